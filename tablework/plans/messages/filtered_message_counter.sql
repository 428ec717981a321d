SELECT 'SUMMARY' AS pk,
       count(*) FILTER (message_attributes['process_with_lambda'].stringValue = '1') AS counter,
       count(*) - counter AS discarded
FROM queue_messages
