WITH {{items}}
SELECT pk[5:] AS url, markers, if(items.attrs['views'] IS NULL, 0, wholes['views']) AS live,
       CASE WHEN live IS NULL THEN 'unreadable' WHEN live < markers THEN 'behind'
            WHEN live = markers THEN 'equal' ELSE 'ahead' END AS verdict,
       array_to_string([one.key || '=' || one.value FOR one IN list_sort(map_entries(map_concat(
           coalesce(items.attrs, MAP {}), MAP {'counter': '{"N":"' || markers || '"}'})))], ';')
           AS attrs
FROM (
    SELECT pk, 'STATISTICS' AS sk, count(*) FILTER (starts_with(keyed_items.sk, 'T#')) AS markers
    FROM keyed_items WHERE starts_with(pk, 'URL#') GROUP BY pk
)
LEFT JOIN items USING (pk, sk)
