WITH {{items}},
{{requests}},
questions AS (
    SELECT DISTINCT op, if(op = 'query_index', key_texts['GSI1PK'], pk) AS key_value,
           CASE op WHEN 'query_index' THEN key_texts['GSI1SK'] WHEN 'query' THEN '' ELSE sk END
               AS sort_value
    FROM requests
    WHERE op IN ('get', 'query', 'query_prefix', 'query_index')
),
entries AS (
    SELECT false AS by_index, pk AS first_key, sk AS second_key, pk, sk, listed FROM items
    UNION ALL SELECT true, strings['GSI1PK'], strings['GSI1SK'], pk, sk, listed FROM items
),
matches AS (
    SELECT * FROM questions JOIN entries ON key_value = first_key
    WHERE by_index = (op = 'query_index') AND starts_with(second_key, sort_value)
      AND (op IN ('query', 'query_prefix') OR second_key = sort_value)
)
SELECT op, key_value, sort_value, pk, sk, listed AS attrs
FROM questions LEFT JOIN matches USING (op, key_value, sort_value)
WHERE key_value IS NOT NULL AND sort_value IS NOT NULL
