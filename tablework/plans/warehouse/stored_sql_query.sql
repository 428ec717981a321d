SELECT l_returnflag, l_linestatus, year(l_shipdate)::int AS ship_year, count(*) AS line_count,
       count(DISTINCT l_orderkey) AS order_count, max(l_shipdate)::date AS last_shipped
FROM lineitem
GROUP BY ALL
