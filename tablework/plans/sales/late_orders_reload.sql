WITH {{text_sales}},
revenue AS (
    SELECT year, month, sum(price) FILTER (NOT is_late) AS on_time, sum(price) AS everything
    FROM text_orders JOIN placed_customers USING (custkey)
    GROUP BY ALL
)
SELECT year, month, count(*) FILTER (is_late) AS late_orders, bool_or(is_late) AS reloaded,
       coalesce(on_time, 0) AS revenue_before, coalesce(everything, 0) AS revenue_after
FROM text_orders LEFT JOIN revenue USING (year, month)
WHERE year IS NOT NULL
GROUP BY ALL
