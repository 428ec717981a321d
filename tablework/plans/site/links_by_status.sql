SELECT status, article_path, count(*) AS links,
       string_agg(rel_img_path, chr(10) ORDER BY rel_img_path) AS image_paths,
       string_agg(original_link_md, chr(10) ORDER BY rel_img_path) AS original_links
FROM link_ledger
GROUP BY ALL
