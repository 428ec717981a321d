records AS (
    SELECT delivery_id, received_at, place, record,
           CASE WHEN (record ->> 'EventSource') = 'aws:sns' THEN 'topic'
                WHEN (record ->> 'eventSource') = 'aws:s3' THEN 'direct' END AS route,
           CASE route
               WHEN 'topic' THEN try(json_extract(record ->> '$.Sns.Message', '$.Records[*]'))
               WHEN 'direct' THEN [record] END AS bodies
    FROM notifications,
         unnest(try(json_extract(payload, '$.Records[*]'))) WITH ORDINALITY AS _(record, place)
),
object_events AS (
    SELECT delivery_id,
           row_number() OVER (PARTITION BY delivery_id ORDER BY place, inner_place) AS position,
           route,
           body ->> '$.s3.bucket.name' AS bucket_name,
           body ->> '$.s3.object.key' AS object_key,
           body ->> 'eventTime' AS event_time,
           if(route = 'topic', record ->> '$.Sns.Timestamp', NULL) AS topic_time,
           received_at
    FROM records, unnest(bodies) WITH ORDINALITY AS _(body, inner_place)
),
measured AS (
    SELECT *,
           (epoch_us(received_at) - stored_us) // 1000 AS total,
           coalesce((published_us - stored_us) // 1000, -1) AS to_topic,
           coalesce((epoch_us(received_at) - published_us) // 1000, -1) AS from_topic
    FROM (
        SELECT *,
               epoch_us(try_cast(event_time AS timestamptz)) AS stored_us,
               epoch_us(try_cast(topic_time AS timestamptz)) AS published_us
        FROM object_events
    )
    WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL
      AND event_time SIMILAR TO {{iso_time}} AND stored_us IS NOT NULL
      AND (route = 'direct' OR topic_time SIMILAR TO {{iso_time}} AND published_us IS NOT NULL)
),
latest AS (
    SELECT DISTINCT ON (bucket_name, object_key) *
    FROM measured
    ORDER BY received_at DESC, delivery_id DESC, position DESC
)
