WITH RECURSIVE {{resolved_links}}
SELECT * REPLACE (line_no::int AS line_no) FROM resolved_links
