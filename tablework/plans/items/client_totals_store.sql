WITH {{items}}
SELECT pk[8:] AS client_id,
       coalesce(sum(numbers['total']::decimal(21, 2)) FILTER (starts_with(sk, 'TX#')), 0)
           AS total_sum,
       count(*) FILTER (starts_with(sk, 'TX#')) AS transactions,
       count(*) FILTER (starts_with(sk, 'TX#') AND numbers['total'] IS NULL) AS skipped
FROM items
WHERE starts_with(pk, 'CLIENT#')
GROUP BY pk
