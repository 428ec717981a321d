WITH {{warehouse_fields}},
lines AS (
    SELECT table_name,
           (max(value) FILTER (column_name IN ('o_orderdate', 'l_shipdate')))::date AS dated,
           count(*) - count(value) AS nulls,
           (first(value ORDER BY place) FILTER (kind = 'money'))::decimal(12, 2) AS money
    FROM fields
    GROUP BY table_name, file_path, line_no
)
SELECT table_name, year(dated) AS year, month(dated) AS month, count(*) AS row_count,
       sum(nulls)::bigint AS null_fields, sum(money) AS amount
FROM lines
GROUP BY ALL
