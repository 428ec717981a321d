WITH {{items}}
SELECT pk, sk, trunc(numbers['ttl']::decimal(38, 19))::bigint AS ttl
FROM items
WHERE (numbers['ttl']::decimal(38, 19) < 1709510400) IS NOT TRUE
