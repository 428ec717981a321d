WITH latest AS (
    SELECT DISTINCT ON (instance_id) entry ->> 'DBInstanceIdentifier' AS instance_id, page_id,
           fetched_at, entry
    FROM api_pages,
         unnest(try(json_extract(body, '$.DBInstances[*]'))) WITH ORDINALITY AS _(entry, place)
    WHERE feed = 'instances' AND instance_id IS NOT NULL
    ORDER BY fetched_at DESC, page_id DESC, place DESC
)
SELECT instance_id, page_id, fetched_at
FROM latest
WHERE (entry ->> 'DBInstanceStatus') = 'available'
  AND list_contains([tag ->> ['Key', 'Value'] FOR tag IN json_extract(entry, '$.TagList[*]')],
                    ['PUT_ME_TO_SLEEP', 'YES'])
