SELECT memory_size,
       trunc(avg(time_in_millis) FILTER (test_method = 'client'))::bigint AS client,
       trunc(avg(time_in_millis) FILTER (test_method = 'resource'))::bigint AS resource
FROM timing_samples
WHERE experiment = 'startup' AND test_method IN ('client', 'resource')
  AND time_in_millis IS NOT NULL
GROUP BY memory_size
