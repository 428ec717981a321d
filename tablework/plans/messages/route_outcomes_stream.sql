SELECT message_id,
       if(try(json_extract(body, '$.return'))::varchar <> '"failure"', 'success', 'failure')
           AS route,
       body
FROM queue_messages
