WITH {{replica}}
SELECT pk[8:] AS client_id,
       count(attrs) FILTER (starts_with(sk, 'TX#')) AS transactions,
       coalesce(sum(numbers['total']::decimal(21, 2)) FILTER (starts_with(sk, 'TX#')), 0)
           AS total_sum
FROM replica
WHERE starts_with(pk, 'CLIENT#')
GROUP BY pk
