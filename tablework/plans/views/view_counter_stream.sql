WITH {{items}}
SELECT url, added, added + if(attrs['views'] IS NULL, 0, wholes['views']) AS views
FROM (SELECT url, count(*) AS added FROM page_views WHERE url IS NOT NULL GROUP BY url)
LEFT JOIN items ON pk = 'URL#' || url AND sk = 'STATISTICS'
