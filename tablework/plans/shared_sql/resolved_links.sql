{{site}},
-- Each step cancels the first ".." against the segment before it.
tries AS (
    SELECT article_path, line_no, turn,
           [part FOR part IN string_split(base || '/' || path, '/') IF part NOT IN ('', '.')] AS way
    FROM links, unnest(['', article_path || '/..', 'static']) WITH ORDINALITY AS _(base, turn)
    UNION ALL
    SELECT article_path, line_no, turn,
           way[:list_position(way, '..') - 2] || way[list_position(way, '..') + 1:]
    FROM tries
    WHERE list_position(way, '..') > 1
),
resolved_links AS (
    FROM links
    LEFT JOIN (
        SELECT article_path, line_no, arg_min(file, turn) AS resolved_path,
               ['root', 'article', 'assets'][min(turn)] AS found_in
        FROM tries JOIN site_files ON file = array_to_string(way, '/')
        GROUP BY ALL
    ) USING (article_path, line_no)
)
