WITH order_lines AS (
    SELECT l_orderkey AS o_orderkey,
           list(json_object('M', json_object(
               'number', if(l_linenumber IS NULL, json_object('NULL', true),
                            json_object('N', l_linenumber::varchar)),
               'product', if(l_partkey IS NULL, json_object('NULL', true),
                             json_object('N', l_partkey::varchar))
           )) ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) AS lines
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT o_orderkey,
       json_object(
           'id', json_object('N', o_orderkey::varchar),
           'priority', if(o_orderpriority IS NULL, json_object('NULL', true),
                          json_object('S', o_orderpriority)),
           'open', if(o_orderstatus IS NULL, json_object('NULL', true),
                      json_object('BOOL', o_orderstatus = 'O')),
           'lines', json_object('L', coalesce(lines, []))
       )::varchar AS item
FROM orders LEFT JOIN order_lines USING (o_orderkey)
