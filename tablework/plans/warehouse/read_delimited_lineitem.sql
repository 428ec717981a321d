WITH {{warehouse_fields}}
SELECT f[1]::bigint AS l_orderkey, f[2]::bigint AS l_partkey, f[3]::int AS l_suppkey,
       f[4]::int AS l_linenumber, f[5]::decimal(12, 2) AS l_quantity,
       f[6]::decimal(12, 2) AS l_extendedprice, f[7]::decimal(12, 2) AS l_discount,
       f[8]::decimal(12, 2) AS l_tax, f[9] AS l_returnflag, f[10] AS l_linestatus,
       f[11]::date AS l_shipdate, f[12]::date AS l_commitdate, f[13]::date AS l_receiptdate,
       f[14] AS l_shipinstruct, f[15] AS l_shipmode, f[16] AS l_comment
FROM text_rows
WHERE table_name = 'lineitem'
