WITH {{text_sales}}
SELECT c_mktsegment, n_name, n_nationkey, r_name, r_regionkey, sum(price) AS total_revenue,
       year, month
FROM text_orders JOIN placed_customers USING (custkey)
WHERE year IS NOT NULL
GROUP BY ALL
