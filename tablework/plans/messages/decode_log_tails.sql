WITH tails AS (
    SELECT DISTINCT message_id, message_attributes['log_tail'].stringValue AS tail,
           tail SIMILAR TO '[A-Za-z0-9+/]*={0,2}' AND length(tail) % 4 = 0 AS is_base64,
           if(is_base64, try(decode(from_base64(tail))), NULL) AS log_text
    FROM queue_messages
    WHERE tail IS NOT NULL
)
SELECT message_id,
       CASE WHEN NOT is_base64 THEN 'not_base64'
            WHEN log_text IS NULL THEN 'not_utf8'
            ELSE 'ok' END AS status,
       log_text
FROM tails
