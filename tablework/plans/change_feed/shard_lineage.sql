WITH RECURSIVE shards AS (
    SELECT shard_id, count(DISTINCT event_id) AS record_count, min(parent_shard_id) AS parent
    FROM change_records
    GROUP BY shard_id
),
walks AS (
    SELECT shard_id, [shard_id] AS trail, parent, 0::bigint AS records_before FROM shards
    UNION ALL
    SELECT walks.shard_id, list_append(trail, shards.shard_id), shards.parent,
           records_before + record_count
    FROM walks JOIN shards ON shards.shard_id = walks.parent
    WHERE NOT list_contains(trail, shards.shard_id)
),
finished AS (FROM walks ANTI JOIN shards ON shards.shard_id = walks.parent)
SELECT shard_id, record_count, trail[-1] AS root_shard_id, (len(trail) - 1)::int AS depth,
       records_before, trail IS NOT NULL AND finished.parent IS NULL AS complete
FROM shards LEFT JOIN finished USING (shard_id)
