WITH RECURSIVE {{counted_views}}
SELECT url, count(*) AS deliveries,
       count(*) FILTER (view_time IS NULL OR client_id IS NULL) AS unidentified,
       coalesce(events, 0) AS unique_views, coalesce(views, 0) AS expiring_views
FROM page_views
LEFT JOIN (
    SELECT url, count(DISTINCT (view_time, client_id)) AS events, count(*) AS views
    FROM counted
    GROUP BY url
) USING (url)
WHERE url IS NOT NULL
GROUP BY url, events, views
