WITH {{changes}},
compared AS (
    SELECT event_id, pk, sk, old_entries,
           lag(event_id) OVER item AS previous_event_id,
           lag(new_entries, 1, list_sort(map_entries(keyed_items.attrs))) OVER item AS expected
    FROM changes LEFT JOIN keyed_items USING (pk, sk)
    WINDOW item AS (PARTITION BY pk, sk ORDER BY turn)
)
SELECT event_id, pk, sk,
       CASE WHEN expected IS NULL THEN 'missed_insert'
            WHEN old_entries IS NULL THEN 'missed_remove'
            ELSE 'missed_modify' END AS problem,
       previous_event_id
FROM compared
WHERE expected IS DISTINCT FROM old_entries
