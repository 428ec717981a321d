WITH counts AS (
    SELECT view_time, count(*) AS deliveries,
           if(view_time SIMILAR TO {{iso_time}}, try_cast(view_time AS timestamptz), NULL) AS instant
    FROM page_views
    GROUP BY view_time
), parts AS (
    SELECT view_time, deliveries, instant,
           if(instant IS NULL, NULL, regexp_replace(view_time, '(Z|-00:00)$', '+00:00')) AS spelled,
           left(spelled, 19) || '.' || rpad(regexp_extract(spelled, '\.(\d+)', 1), 6, '0') AS clock,
           right(spelled, 6) AS ending
    FROM counts
)
SELECT view_time, deliveries, to_base64(encode('DT:' || clock || ending)) AS stored,
       instant AS time_back,
       (ending[:3]::int * 60 + (ending[1] || ending[5:])::int)::int AS offset_minutes,
       clock AS local_time
FROM parts
