WITH {{configurations}},
draws AS (
    SELECT *, ('0x' || sha256(configuration_identifier || '#' || attempts)[:2])::int AS draw
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS attempts FROM configurations)
)
SELECT DISTINCT ON (configuration_identifier) configuration_identifier, attempts,
       CASE WHEN draw < 8 THEN 'failed' WHEN draw > 102 THEN 'succeeded' ELSE 'exhausted' END
           AS outcome,
       [0, 3, 9, 21, 45][attempts] AS waited_seconds
FROM draws
WHERE draw NOT BETWEEN 8 AND 102 OR attempts = 5
ORDER BY attempts
