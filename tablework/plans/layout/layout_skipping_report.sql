WITH placed AS (
    SELECT 'sorted' AS layout, row_number() OVER (ORDER BY event_type, ts, value) AS place, *
    FROM events
    UNION ALL
    SELECT 'unsorted', row_number() OVER (ORDER BY event_id, event_type, ts, value), *
    FROM events
),
row_groups AS (
    SELECT layout AS of_layout, count(*) AS size,
           'view' BETWEEN min(event_type) AND max(event_type) AS has_view,
           'error' BETWEEN min(event_type) AND max(event_type)
               OR 'signup' BETWEEN min(event_type) AND max(event_type) AS has_listed,
           min(value) <= 8.24 AS has_small,
           min(ts) <= TIMESTAMP '2024-01-15 05:00:00' AS has_early
    FROM placed
    GROUP BY layout, (place - 1) * 10 // (SELECT count(*) FROM events)
),
cases AS (
    SELECT layout,
           unnest(['all', 'equals', 'in_list', 'at_most', 'until', 'until_and_equals']) AS scan
    FROM unnest(['sorted', 'unsorted']) AS _(layout)
)
SELECT layout, scan, count(size) AS groups_read, coalesce(sum(size), 0)::bigint AS rows_read
FROM cases
LEFT JOIN row_groups ON layout = of_layout AND CASE scan
    WHEN 'equals' THEN has_view
    WHEN 'in_list' THEN has_listed
    WHEN 'at_most' THEN has_small
    WHEN 'until' THEN has_early
    WHEN 'until_and_equals' THEN has_early AND has_view
    ELSE true END
GROUP BY ALL
