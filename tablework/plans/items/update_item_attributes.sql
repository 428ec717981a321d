WITH {{items}},
{{requests}},
writes AS (
    SELECT pk, sk, attrs, 0 AS turn FROM items
    UNION ALL
    SELECT pk, sk, requests.attrs, turn
    FROM requests LEFT JOIN items USING (pk, sk)
    WHERE op = 'update' AND has_key AND len(requests.mistyped) = 0
    QUALIFY bool_or(list_has_all(map_keys(requests.attrs), coalesce(items.mistyped, [])))
        OVER (PARTITION BY pk, sk ORDER BY turn)
),
patched AS (
    SELECT pk, sk, count(*) FILTER (turn > 0) AS applied,
           list_reduce(list(attrs ORDER BY turn), lambda so_far, patch: map_concat(so_far, patch))
               AS attrs
    FROM writes
    GROUP BY pk, sk
)
SELECT pk, sk, listed AS attrs, applied
FROM (
    SELECT *,
           {{attribute_views}}
    FROM patched
)
