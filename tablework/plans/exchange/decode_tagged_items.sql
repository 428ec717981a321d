WITH {{items}}
SELECT pk, sk, strings['type'] AS item_type, strings['Title'] AS title,
       numbers['total']::decimal(38, 2) AS total,
       try((attrs['settled'] ->> 'BOOL')::boolean) AS settled,
       wholes['views'] AS views, wholes['ttl'] AS ttl,
       (len([one FOR one IN map_entries(attrs)
             IF one.key IN ('type', 'Title', 'total', 'settled', 'views', 'ttl')
                AND try(json_keys(one.value)) IS DISTINCT FROM ['NULL']])
        - list_count([item_type, title, total::varchar, settled::varchar, views::varchar,
                      ttl::varchar]))::int AS misfits
FROM items
