{{warehouse_fields}},
text_orders AS (
    SELECT try_cast(f[2] AS bigint) AS custkey, try_cast(f[4] AS decimal(12, 2)) AS price,
           year(try_cast(f[5] AS date)) AS year, month(try_cast(f[5] AS date)) AS month,
           starts_with(file_path, 'warehouse/orders/late-') AS is_late
    FROM text_rows
    WHERE table_name = 'orders'
),
text_customers AS (
    SELECT try_cast(f[1] AS bigint) AS custkey, try_cast(f[4] AS int) AS n_nationkey,
           f[7] AS c_mktsegment
    FROM text_rows
    WHERE table_name = 'customer'
),
text_nations AS (
    SELECT try_cast(f[1] AS int) AS n_nationkey, f[2] AS n_name,
           try_cast(f[3] AS int) AS r_regionkey
    FROM text_rows
    WHERE table_name = 'nation'
),
text_regions AS (
    SELECT try_cast(f[1] AS int) AS r_regionkey, f[2] AS r_name
    FROM text_rows
    WHERE table_name = 'region'
),
placed_customers AS (
    FROM text_customers JOIN text_nations USING (n_nationkey) JOIN text_regions USING (r_regionkey)
)
