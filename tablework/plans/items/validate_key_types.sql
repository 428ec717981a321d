WITH checks AS (
    SELECT request_id, turn, name,
           if(turn <= 2, item_key[name], attrs[name]) AS value,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN len(try(json_keys(value))) = 1 THEN json_keys(value)[1]
                ELSE 'untagged' END AS found,
           found <> 'S' AND (turn <= 2 OR value IS NOT NULL) AS fails
    FROM item_requests, unnest(['PK', 'SK', 'GSI1PK', 'GSI1SK']) WITH ORDINALITY AS _(name, turn)
    WHERE op IN ('put', 'put_if_absent')
)
SELECT request_id,
       NOT bool_or(fails AND turn <= 2) AS valid_without_index,
       NOT bool_or(fails) AS valid_with_index,
       arg_min(name, turn) FILTER (fails) AS key_name,
       max('S') FILTER (fails) AS expected_type,
       arg_min(found, turn) FILTER (fails) AS actual_type
FROM checks
GROUP BY request_id
