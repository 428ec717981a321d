WITH {{items}},
{{requests}}
SELECT request_id, items.attrs IS NOT NULL AS found, items.listed AS attrs,
       coalesce(items.wholes['views'], 0) AS views
FROM requests LEFT JOIN items USING (pk, sk)
WHERE op = 'get'
