identified AS (
    SELECT *, floor(epoch(arrived_at))::bigint AS moment
    FROM page_views
    WHERE url IS NOT NULL AND view_time IS NOT NULL AND client_id IS NOT NULL
),
counted AS (
    SELECT url, view_time, client_id, min(moment) AS moment FROM identified GROUP BY ALL
    UNION ALL
    SELECT url, view_time, client_id, min(identified.moment)
    FROM counted JOIN identified USING (url, view_time, client_id)
    WHERE identified.moment > counted.moment + 604800
    GROUP BY ALL
)
