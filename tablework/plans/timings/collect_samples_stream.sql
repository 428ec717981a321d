SELECT experiment, test_method, memory_size, item_size, count(*) AS sample_count,
       string_agg(time_in_millis::varchar, ',' ORDER BY recorded_at, sample_id) AS samples
FROM timing_samples
WHERE time_in_millis IS NOT NULL
GROUP BY ALL
