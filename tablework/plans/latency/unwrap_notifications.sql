WITH {{object_events}}
SELECT * EXCLUDE (received_at) REPLACE (position::int AS position) FROM object_events
