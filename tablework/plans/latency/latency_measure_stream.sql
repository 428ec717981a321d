WITH {{object_events}}
SELECT bucket_name, object_key, total AS store_to_function_ms, to_topic AS store_to_topic_ms,
       from_topic AS topic_to_function_ms, event_time, coalesce(topic_time, 'N/A') AS topic_time,
       received_at
FROM latest
