WITH {{object_events}}
SELECT route, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS event_count, avg(total) AS mean_ms, min(total) AS min_ms, max(total) AS max_ms
FROM measured
GROUP BY ALL
