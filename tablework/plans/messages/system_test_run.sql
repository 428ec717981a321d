WITH {{configurations}},
draws AS (
    SELECT *, ('0x' || sha256(configuration_identifier)[:2])::int AS draw FROM configurations
)
SELECT configuration_identifier, draw >= 48 AS passed, if(draw < 38, 'test failed', NULL) AS error,
       count(*) FILTER (draw >= 48) OVER () AS passed_total,
       count(*) FILTER (draw < 48) OVER () AS failed_total,
       count(*) OVER () AS total
FROM draws
