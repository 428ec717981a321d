SELECT row_number() OVER (ORDER BY event_type, ts, value, event_id) AS position,
       event_type, ts, value, event_id
FROM events
