WITH {{product_values}}
SELECT supplier,
       max(value) FILTER (column_name = 'supplier_name') AS supplier_name,
       max(value) FILTER (column_name = 'product_name') AS product_name,
       max(as_double) FILTER (column_name = 'price') AS price,
       max(as_bigint) FILTER (column_name = 'quantity') AS quantity,
       max(as_bigint) FILTER (column_name = 'weight') AS weight,
       (count(value) FILTER (table_type = 'double' AND as_double IS NULL
                             OR table_type = 'bigint' AND as_bigint IS NULL))::int AS failed_values,
       supplier IN (SELECT supplier FROM product_columns WHERE drifts) AS partition_updated
FROM product_values
WHERE line_no > 1
GROUP BY supplier, file_path, line_no
