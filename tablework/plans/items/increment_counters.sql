WITH {{items}},
{{requests}},
steps AS (
    SELECT pk, sk, requests.wholes['views'] AS step, items.wholes['views'] AS initial,
           step IS NOT NULL AND if(
               items.attrs['views'] IS NULL,
               bool_or(op = 'add' AND step IS NOT NULL) OVER (PARTITION BY pk, sk ORDER BY turn),
               initial IS NOT NULL) AS accepted
    FROM requests LEFT JOIN items USING (pk, sk)
    WHERE op IN ('add', 'increment') AND has_key
)
SELECT pk, sk,
       coalesce(coalesce(initial, 0) + sum(step) FILTER (accepted), initial)::bigint AS views,
       count(*) FILTER (accepted) AS applied,
       count(*) FILTER (NOT accepted) AS rejected
FROM steps
GROUP BY pk, sk, initial
