-- Per document, the words inside a window of ten words of a benchmark item, and those items.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes FROM split WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(IF(is_item, [least(len(words), 10)], (FROM sizes))) AS size
    FROM split WHERE len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(passages) AS passage, generate_subscripts(passages, 1) AS place
    FROM (
        SELECT *, [array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)] AS passages
        FROM sized
    )
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
