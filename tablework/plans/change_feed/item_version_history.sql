WITH {{changes}},
spans AS (
    SELECT *, lead(created_at) OVER item AS valid_to, lead(event_name) OVER item AS ended_by,
           {{attribute_views}}
    FROM changes
    WINDOW item AS (PARTITION BY pk, sk ORDER BY turn)
)
SELECT pk, sk, row_number() OVER (PARTITION BY pk, sk ORDER BY turn) AS version,
       created_at AS valid_from, valid_to, ended_by, listed AS attrs
FROM spans
WHERE listed IS NOT NULL
