WITH points AS (
    SELECT test_method, split_part(item_size, '_', 2) AS shape, time_in_millis AS y,
           try_cast(split_part(item_size, 'KB', 1) AS double) / try_cast(memory_size AS int) AS x
    FROM timing_samples
    WHERE experiment = 'read' AND test_method IN ('client', 'resource') AND y IS NOT NULL
      AND memory_size SIMILAR TO '\d{1,9}' AND try_cast(memory_size AS int) > 0
      AND item_size SIMILAR TO '\d{1,9}KB_(FLAT|NESTED)'
),
fitted AS (
    SELECT test_method, shape, count(*) AS sample_count,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
    FROM points
    GROUP BY ALL
)
SELECT fitted.*, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse,
       intercept + slope * 200 / 512 AS predicted_ms
FROM fitted JOIN points USING (test_method, shape)
GROUP BY ALL
