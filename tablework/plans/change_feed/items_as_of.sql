WITH {{changes}},
restored AS (
    SELECT *,
           {{attribute_views}}
    FROM (
        SELECT pk, sk, attrs, NULL AS created_at, 0 AS turn FROM keyed_items
        UNION ALL
        SELECT pk, sk, attrs, created_at, turn
        FROM changes
        WHERE created_at <= TIMESTAMPTZ '2024-03-20 00:00:00+00:00'
    )
    QUALIFY turn = max(turn) OVER (PARTITION BY pk, sk)
)
SELECT pk, sk, listed AS attrs, created_at AS changed_at FROM restored WHERE listed IS NOT NULL
