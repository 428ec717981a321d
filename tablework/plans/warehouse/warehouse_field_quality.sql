WITH {{warehouse_fields}}
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (raw IS NULL) AS missing_count,
       count(*) FILTER (raw = '') AS empty_count,
       count(*) FILTER (raw <> '' AND value IS NULL) AS unreadable_count,
       count(value) AS valid_count
FROM fields
GROUP BY ALL
