WITH {{items}},
attributes AS (
    SELECT pk, sk, mistyped, one.key AS name,
           list_has_all(map_keys(numbers), mistyped) AS repaired,
           if(repaired AND one.key IN mistyped, '{"S":"' || numbers[one.key] || '"}', one.value)
               AS value
    FROM items, unnest(map_entries(attrs)) AS _(one)
    WHERE len(mistyped) > 0
)
SELECT pk, sk, array_to_string(mistyped, ',') AS bad_keys,
       if(repaired, 'repaired', 'quarantined') AS outcome,
       count(*) FILTER (name IN ('GSI1PK', 'GSI1SK') AND try(json_keys(value)) = ['S']) = 2
           AS indexed,
       string_agg(name || '=' || value, ';' ORDER BY name) AS attrs
FROM attributes
GROUP BY pk, sk, mistyped, repaired
