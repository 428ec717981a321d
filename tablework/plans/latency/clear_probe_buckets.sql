WITH {{object_events}},
everything AS (
    SELECT bucket_name, 'measurement' AS kind FROM latest
    UNION ALL
    SELECT bucket_name, if(bucket_name IN ('probe-direct', 'probe-topic'), 'probe', 'other')
    FROM stored_objects
)
SELECT bucket_name, count(*) FILTER (kind = 'measurement') AS measurements_deleted,
       count(*) FILTER (kind = 'probe') AS objects_deleted,
       count(*) FILTER (kind = 'other') AS objects_left
FROM everything
GROUP BY bucket_name
