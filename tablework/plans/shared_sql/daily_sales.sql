daily_sales AS (
    SELECT c_mktsegment, n_name, n_nationkey, r_name, r_regionkey,
           orders.o_orderdate::date AS o_orderdate,
           sum(try_cast(o_totalprice::varchar AS decimal(12, 2))) AS total_revenue,
           isodow(orders.o_orderdate) AS day_of_week,
           year(orders.o_orderdate) AS year,
           month(orders.o_orderdate) AS month,
           day(orders.o_orderdate) AS day_of_month
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN region ON r_regionkey = n_regionkey
    GROUP BY ALL
)
