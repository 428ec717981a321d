SELECT pk, sk, place::int AS position, element ->> '$.M.time.S' AS entry_time,
       element ->> '$.M.action.S' AS entry_action, element ->> '$.M.id.S' AS entry_id
FROM (
    SELECT pk, sk, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT pk, sk, try(json_extract(attrs['payload'], '$.L[*]')) AS elements FROM keyed_items)
)
