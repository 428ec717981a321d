SELECT experiment, test_method, memory_size, item_size, (place - 1) // 10000 + 1 AS part,
       count(*) AS sample_count, string_agg(time_in_millis, ',' ORDER BY place) AS samples
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY experiment, test_method, memory_size, item_size
        ORDER BY recorded_at, sample_id) AS place
    FROM timing_samples
    WHERE time_in_millis IS NOT NULL
)
GROUP BY ALL
