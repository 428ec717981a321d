changes AS (
    SELECT *, row_number() OVER (ORDER BY sequence_number::bignum, event_id) AS turn
    FROM (
        SELECT DISTINCT ON (event_id) *,
               {{key_texts}},
               [one FOR one IN list_sort(map_entries(old_image)) IF one.key NOT IN ('PK', 'SK')]
                   AS old_entries,
               [one FOR one IN list_sort(map_entries(new_image)) IF one.key NOT IN ('PK', 'SK')]
                   AS new_entries,
               if(event_name = 'REMOVE', NULL, map_from_entries(new_entries)) AS attrs
        FROM change_records
    )
    WHERE pk IS NOT NULL AND sk IS NOT NULL
)
