WITH pins AS (
    SELECT page_id, place, pin,
           [id FOR id IN list_sort(pin ->> '$.tags[*].id') IF id IS NOT NULL] AS ids
    FROM api_pages, unnest(try(json_extract(body, '$.items[*]'))) WITH ORDINALITY AS _(pin, place)
    WHERE feed = 'pins'
)
SELECT page_id, place::int AS position, pin ->> '$.item.id' AS pin_id,
       pin ->> '$.item.additionalFields.pinName' AS pin_name,
       pin ->> '$.item.additionalFields.pinDescription' AS pin_description,
       (pin ->> '$.item.additionalFields.y')::double AS y,
       coalesce(array_to_string(ids, ','), '') AS tag_ids,
       len([id FOR id IN ids IF ends_with(id, '#regional-edge-caches')]) > 0 AS regional
FROM pins
