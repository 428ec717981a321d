WITH {{items}},
{{requests}},
questions AS (
    SELECT DISTINCT pk, if(op = 'query', '', sk) AS prefix
    FROM requests
    WHERE op IN ('query', 'query_prefix')
)
SELECT pk, prefix, sk, row_number() OVER (PARTITION BY pk, prefix ORDER BY sk) AS position,
       listed AS attrs
FROM questions JOIN items USING (pk)
WHERE starts_with(sk, prefix)
