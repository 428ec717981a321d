WITH {{site}}
SELECT article_path, length(text) AS characters, count(line_no) AS links,
       count(line_no) - count(alt_text) AS missing_alt
FROM articles LEFT JOIN links USING (article_path)
GROUP BY ALL
