WITH {{object_events}}
SELECT bucket_name, count(*) AS objects,
       avg(total) AS total_mean, min(total) AS total_min, max(total) AS total_max,
       avg(to_topic) AS to_topic_mean, min(to_topic) AS to_topic_min, max(to_topic) AS to_topic_max,
       avg(from_topic) AS from_topic_mean, min(from_topic) AS from_topic_min,
       max(from_topic) AS from_topic_max
FROM latest
GROUP BY bucket_name
