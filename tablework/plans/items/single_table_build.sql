SELECT 'CLIENT#' || c_custkey AS pk, 'METADATA' AS sk, 'CLIENT' AS item_type, c_name AS name,
       NULL AS total, NULL AS gsi1pk, NULL AS gsi1sk
FROM customer
UNION ALL
SELECT 'CLIENT#' || o_custkey, 'TX#' || o_orderkey AS sk, 'TX', NULL,
       try_cast(o_totalprice::varchar AS decimal(12, 2)), sk, sk
FROM orders
WHERE o_custkey IS NOT NULL
