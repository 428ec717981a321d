WITH cells AS (
    SELECT memory_size,
           lower(CASE
               WHEN test_method IN ('client', 'resource')
                AND item_size SIMILAR TO '(4|64|128|256|400)KB_(FLAT|NESTED)'
               THEN 'kb' || replace(item_size, 'KB', '') || '_' || test_method[1]
               WHEN test_method = 'deserialize'
                AND item_size IN ('DESERIALIZED_FLAT', 'DESERIALIZED_NESTED')
               THEN replace(item_size, 'DESERIALIZED', 'DESERIALIZE')
           END) AS cell,
           (sum(time_in_millis) // count(*))::bigint AS mean
    FROM timing_samples
    WHERE experiment = 'read' AND time_in_millis IS NOT NULL AND cell IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM cells PIVOT (max(mean) FOR cell IN (
    'kb4_flat_c', 'kb4_flat_r', 'kb4_nested_c', 'kb4_nested_r',
    'kb64_flat_c', 'kb64_flat_r', 'kb64_nested_c', 'kb64_nested_r',
    'kb128_flat_c', 'kb128_flat_r', 'kb128_nested_c', 'kb128_nested_r',
    'kb256_flat_c', 'kb256_flat_r', 'kb256_nested_c', 'kb256_nested_r',
    'kb400_flat_c', 'kb400_flat_r', 'kb400_nested_c', 'kb400_nested_r',
    'deserialize_flat', 'deserialize_nested'
))
