WITH RECURSIVE {{counted_views}}
SELECT url, views, count(*) - views AS duplicates
FROM identified JOIN (SELECT url, count(*) AS views FROM counted GROUP BY url) USING (url)
GROUP BY url, views
