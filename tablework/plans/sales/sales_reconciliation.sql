WITH {{text_sales}},
matched AS (
    SELECT *,
           EXISTS (FROM text_customers WHERE custkey = text_orders.custkey) AS has_customer,
           (SELECT count(*) FROM placed_customers WHERE custkey = text_orders.custkey) AS matches
    FROM text_orders
)
SELECT year, month,
       CASE WHEN year IS NULL THEN 'undated'
            WHEN NOT has_customer THEN 'no_customer'
            WHEN matches = 0 THEN 'no_geography'
            WHEN matches > 1 THEN 'multiplied'
            ELSE 'counted' END AS fate,
       count(*) AS order_count,
       coalesce(sum(price), 0) AS raw_revenue,
       coalesce(sum(price * matches) FILTER (year IS NOT NULL), 0) AS rollup_revenue
FROM matched
GROUP BY ALL
