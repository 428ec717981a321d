product_lines AS (
    SELECT file_path, line_no,
           regexp_extract(file_path, 'supplier=([^/]*)', 1) AS supplier,
           [nullif(if(part SIMILAR TO '"([^"]|"")*"', replace(part[2:-2], '""', '"'), part), '')
            FOR part IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS parts
    FROM landing_lines
    WHERE file_path SIMILAR TO 'products/supplier=[^/]*/[^/]*\.csv' AND line <> ''
),
product_values AS (
    SELECT body.supplier, file_path, body.line_no, column_name,
           if(body.line_no > 1, body.parts[place], NULL) AS value,
           if(value SIMILAR TO ' *-?\d+ *', try_cast(value AS bigint), NULL) AS as_bigint,
           if(value SIMILAR TO ' *-?\d+(\.\d+)? *', try_cast(value AS double), NULL) AS as_double,
           CASE WHEN column_name IN ('supplier_name', 'product_name') THEN 'string'
                WHEN column_name = 'price' THEN 'double'
                WHEN column_name IN ('quantity', 'weight') THEN 'bigint' END AS table_type
    FROM product_lines AS head
    JOIN product_lines AS body USING (file_path)
    JOIN unnest(head.parts) WITH ORDINALITY AS _(column_name, place) ON true
    WHERE head.line_no = 1
),
product_columns AS (
    SELECT supplier, column_name, count(value) AS value_count,
           CASE count(value) WHEN 0 THEN NULL
                             WHEN count(as_bigint) THEN 'bigint'
                             WHEN count(as_double) THEN 'double'
                             ELSE 'string' END AS inferred_type,
           table_type,
           coalesce(inferred_type <> table_type, false) AS drifts
    FROM product_values
    GROUP BY supplier, column_name, table_type
)
