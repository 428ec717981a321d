WITH stored AS (
    SELECT event_type AS category, try_cast(value::varchar AS decimal(9, 2)) AS number,
           ts AT TIME ZONE 'UTC' AS instant, event_id,
           instant <= TIMESTAMPTZ '2024-01-15 17:00:00+12:00' AS is_early
    FROM events
)
SELECT scan, count(event_id) AS row_count, count(DISTINCT category) AS categories,
       sum(number) AS number_sum, min(instant) AS first_ts, max(instant) AS last_ts
FROM unnest(['all', 'equals', 'in_list', 'at_most', 'until', 'until_and_equals']) AS _(scan)
LEFT JOIN stored ON CASE scan
    WHEN 'equals' THEN category = 'view'
    WHEN 'in_list' THEN category IN ('error', 'signup')
    WHEN 'at_most' THEN number <= 8.24
    WHEN 'until' THEN is_early
    WHEN 'until_and_equals' THEN is_early AND category = 'view'
    ELSE true END
GROUP BY scan
