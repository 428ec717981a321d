WITH {{items}},
deliveries AS (
    SELECT url, 'URL#' || url AS pk, 'T#' || view_time || '#CID#' || client_id AS sk
    FROM page_views
    WHERE pk IS NOT NULL AND sk IS NOT NULL
),
tallies AS (
    SELECT url, count(DISTINCT sk) FILTER (attrs IS NULL) AS added, count(*) - added AS duplicates
    FROM deliveries LEFT JOIN keyed_items USING (pk, sk)
    GROUP BY url
)
SELECT url, added, duplicates, added + if(attrs['views'] IS NULL, 0, wholes['views']) AS views
FROM tallies LEFT JOIN items ON pk = 'URL#' || url AND sk = 'STATISTICS'
