WITH {{object_events}},
watched AS (FROM stored_objects SEMI JOIN measured USING (bucket_name))
SELECT bucket_name, object_key,
       CASE WHEN size_bytes IS NULL THEN 'not_stored'
            WHEN count(delivery_id) = 0 THEN 'never_notified'
            ELSE 'repeated' END AS finding,
       count(delivery_id) AS event_count, max(received_at) AS last_received_at
FROM measured FULL JOIN watched USING (bucket_name, object_key)
GROUP BY 1, 2, size_bytes
HAVING size_bytes IS NULL OR event_count <> 1
