SELECT DISTINCT event_id, attribute,
       CASE WHEN old_image[attribute] IS NULL THEN 'added'
            WHEN new_image[attribute] IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_image[attribute] AS old_value, new_image[attribute] AS new_value
FROM change_records, unnest(map_keys(old_image) || map_keys(new_image)) AS _(attribute)
WHERE event_name = 'MODIFY' AND old_image IS NOT NULL AND new_image IS NOT NULL
  AND old_value IS DISTINCT FROM new_value
  AND NOT (attribute = 'ServiceToken' AND change = 'changed')
