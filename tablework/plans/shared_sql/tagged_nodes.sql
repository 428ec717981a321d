-- Every tagged value at any depth, with the tags of the values that it lies in.
nodes AS (
    SELECT pk, sk, one.key AS path, try_cast(one.value AS json) AS node, '' AS within
    FROM keyed_items, unnest(map_entries(attrs)) AS _(one)
    UNION ALL
    SELECT pk, sk, path || '/' || unnest(names), unnest(parts), within || '/' || tag
    FROM (
        SELECT *, json_keys(node)[1] AS tag,
               CASE tag WHEN 'M' THEN json_extract(node, '$.M.*')
                        WHEN 'L' THEN json_extract(node, '$.L[*]')
                        ELSE [json_object('B', one) FOR one IN json_extract(node, '$.BS[*]')]
               END AS parts,
               if(tag = 'M', json_keys(node, '$.M'), range(1, len(parts) + 1)::varchar[]) AS names
        FROM nodes
        WHERE json_keys(node) IN (['M'], ['L'], ['BS'])
    )
),
leaves AS (
    SELECT pk, sk, path, json_keys(node)[1] AS tag,
           if(tag = 'NULL', NULL, json_extract_string(node, '$.*')[1]) AS value, within
    FROM nodes
    WHERE len(json_keys(node)) = 1 AND tag NOT IN ('M', 'L', 'BS')
)
