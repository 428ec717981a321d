WITH {{items}},
entries AS (
    SELECT index_name,
           [if(is_number, numbers[name]::decimal(38,18)::varchar, strings[name]) FOR name IN names]
               AS key,
           CASE WHEN list_count([attrs[name] FOR name IN names]) > list_count(key) THEN 'mistyped'
                WHEN list_count(key) < len(names) THEN 'absent' ELSE 'indexed' END AS state
    FROM items, (VALUES
        ('isbn', ['GSI1PK'], false), ('author_title', ['Author', 'Title'], false),
        ('type_birthday', ['type', 'Birthday'], false), ('amount', ['total'], true),
        ('expiry', ['ttl'], true)) AS _(index_name, names, is_number)
)
SELECT index_name, count(*) FILTER (state = 'indexed') AS indexed,
       count(*) FILTER (state = 'absent') AS absent,
       count(*) FILTER (state = 'mistyped') AS mistyped,
       count(DISTINCT key[1]) FILTER (state = 'indexed') AS partitions,
       coalesce(max(in_partition) FILTER (state = 'indexed'), 0) AS largest_partition,
       count(*) FILTER (state = 'indexed' AND with_key > 1) AS ambiguous
FROM (
    SELECT *, count(*) OVER (PARTITION BY index_name, state, key[1]) AS in_partition,
           count(*) OVER (PARTITION BY index_name, state, key) AS with_key
    FROM entries
)
GROUP BY index_name
