WITH {{items}}, classified AS (
    SELECT *,
           CASE WHEN pk ^@ 'AUTHOR#' AND sk = 'METADATA' THEN 'author'
                WHEN pk ^@ 'AUTHOR#' AND sk ^@ 'ISBN#' THEN 'book'
                WHEN pk ^@ 'CLIENT#' AND sk ^@ 'TX#' THEN 'transaction'
                WHEN pk ^@ 'CLIENT#' AND sk = 'SUMMARY' THEN 'summary'
                WHEN pk ^@ 'URL#' AND sk = 'STATISTICS' THEN 'counter'
                WHEN pk ^@ 'URL#' AND sk LIKE 'T#%#CID#%' THEN 'marker'
                ELSE 'other' END AS entity,
           sk[instr(sk, '#') + 1:] AS rest
    FROM items
)
SELECT pk, sk, entity,
       if(entity = 'other', NULL, pk[instr(pk, '#') + 1:]) AS key_owner,
       CASE WHEN entity IN ('book', 'transaction') THEN rest
            WHEN entity = 'marker' THEN rest[instr(rest, '#CID#') + 5:] END AS key_id,
       if(entity = 'marker', split_part(rest, '#CID#', 1), NULL) AS key_time,
       if(entity = 'author', strings['Birthday'], NULL) AS birthday,
       if(entity = 'book', strings['Title'], NULL) AS title,
       if(entity = 'transaction', numbers['total']::decimal(38, 2), NULL) AS total,
       if(entity = 'summary', numbers['totalSum']::decimal(38, 2), NULL) AS total_sum,
       if(entity = 'counter', wholes['views'], NULL) AS views,
       if(entity = 'marker', wholes['ttl'], NULL) AS ttl
FROM classified
