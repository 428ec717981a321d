WITH {{items}},
{{requests}}
SELECT DISTINCT ON (pk, sk) pk, sk, listed AS attrs, request_id
FROM (
    FROM items
    UNION ALL BY NAME
    FROM requests WHERE op = 'put_if_absent' AND has_key AND len(mistyped) = 0
)
ORDER BY turn NULLS FIRST
