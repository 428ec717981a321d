site_files AS (
    SELECT object_key AS file, size_bytes, body
    FROM stored_objects
    WHERE bucket_name = 'site-source' AND body IS NOT NULL
),
articles AS (
    SELECT file AS article_path, regexp_replace(try(decode(body)), '\r\n?', chr(10), 'g') AS text
    FROM site_files
    WHERE starts_with(file, 'content/') AND ends_with(lower(file), '.md') AND text IS NOT NULL
),
links AS (
    SELECT article_path, line_no,
           regexp_extract(line, '!\[(.*)\]\((.*)\)', 0) AS full_match,
           nullif(regexp_extract(line, '!\[(.*)\]\((.*)\)', 1), '') AS alt_text,
           regexp_extract(line, '!\[(.*)\]\((.*)\)', 2) AS path
    FROM articles, unnest(string_split(text, chr(10))) WITH ORDINALITY AS _(line, line_no)
    WHERE full_match <> ''
)
