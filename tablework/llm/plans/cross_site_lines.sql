-- Every document without the lines that ten or more sources have.
WITH lines AS (
    SELECT doc_id, source, line, number, trim(line, E' \t\n\f\r' || chr(11)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), spread AS (
    SELECT trimmed, trimmed != '' AND count(DISTINCT source) >= 10 AS removed
    FROM lines GROUP BY trimmed
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS kept,
        count(*) AS n_lines,
        count(*) FILTER (removed) AS n_removed_lines
    FROM lines JOIN spread USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
