WITH {{items}},
{{requests}}
SELECT request_id, count(items.pk) AS hits,
       first(items.pk ORDER BY items.pk, items.sk) AS pk,
       first(items.sk ORDER BY items.pk, items.sk) AS sk,
       first(items.strings['Title'] ORDER BY items.pk, items.sk) AS title
FROM requests
LEFT JOIN items ON items.strings['GSI1PK'] = key_texts['GSI1PK']
               AND items.strings['GSI1SK'] = key_texts['GSI1SK']
WHERE op = 'query_index'
GROUP BY request_id
