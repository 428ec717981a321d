configurations AS (
    SELECT DISTINCT try(body ->> 'configuration_identifier') AS configuration_identifier
    FROM queue_messages
    WHERE try(json_type(body, '$.configuration_identifier')) = 'VARCHAR'
)
