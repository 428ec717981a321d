WITH {{items}},
{{requests}}
SELECT pk, sk, items.listed AS attrs, count(request_id) AS refused
FROM items LEFT JOIN (FROM requests WHERE op = 'delete') AS deletes USING (pk, sk)
GROUP BY pk, sk, items.listed
HAVING bool_or(list_has_all(map_entries(items.attrs), map_entries(deletes.attrs))) IS NOT TRUE
