{{changes}},
-- Every key of the snapshot or the feed in its final state; a deleted item has null attrs.
replica AS (
    SELECT *,
           {{attribute_views}}
    FROM (
        SELECT pk, sk, attrs, NULL AS sequence_number, 0 AS turn FROM keyed_items
        UNION ALL
        SELECT pk, sk, attrs, sequence_number, turn FROM changes
    )
    QUALIFY turn = max(turn) OVER (PARTITION BY pk, sk)
)
