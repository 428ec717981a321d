WITH view_events AS (
    SELECT url, (try_cast(view_time AS timestamptz) AT TIME ZONE 'UTC')::date AS view_date,
           (min(arrived_at) AT TIME ZONE 'UTC')::date AS arrival_date
    FROM page_views
    WHERE url IS NOT NULL AND client_id IS NOT NULL AND view_time SIMILAR TO {{iso_time}}
    GROUP BY url, view_time, client_id
)
SELECT url, view_date, count(*) AS views, count(*) FILTER (arrival_date > view_date) AS late_views
FROM view_events
WHERE view_date IS NOT NULL
GROUP BY ALL
