WITH {{daily_sales}}
SELECT c_mktsegment, n_name, n_nationkey, r_name, r_regionkey,
       sum(total_revenue) AS total_revenue, year, month
FROM daily_sales
WHERE year = 1995 AND month = 6
GROUP BY ALL
