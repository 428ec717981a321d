WITH positioned AS (
    SELECT shard_id, sequence_number::bignum AS number,
           max(number) FILTER (created_at < TIMESTAMPTZ '2024-03-15 12:00:00+00:00')
               OVER (PARTITION BY shard_id) AS start_after
    FROM change_records
)
SELECT shard_id, if(start_after IS NULL, 'oldest', 'latest') AS start_mode, count(*) AS deliveries,
       min(number)::varchar AS first_sequence, max(number)::varchar AS last_sequence
FROM positioned
WHERE start_after IS NULL OR number > start_after
GROUP BY ALL
