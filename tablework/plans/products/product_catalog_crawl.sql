WITH {{product_values}}
SELECT * FROM product_columns
