SELECT nullif(p_brand, '') AS supplier, p_partkey AS product_id,
       nullif(p_name, '') AS product_name, p_retailprice AS price, p_size AS weight
FROM part
