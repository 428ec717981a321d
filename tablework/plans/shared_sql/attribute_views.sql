-- Views of the map attrs: as one text, and as maps of its strings, numbers and whole numbers.
           if(attrs IS NULL, NULL, coalesce(array_to_string(
               [one.key || '=' || one.value FOR one IN list_sort(map_entries(attrs))], ';'), ''))
               AS listed,
           [one FOR one IN map_entries(attrs) IF len(try(json_keys(one.value))) = 1] AS tagged,
           map_from_entries([(one.key, one.value ->> 'S') FOR one IN tagged]) AS strings,
           map_from_entries([(one.key, one.value ->> 'N') FOR one IN tagged
               IF (one.value ->> 'N') SIMILAR TO '-?\d{1,18}(\.\d+)?']) AS numbers,
           map_from_entries([(one.key, (one.value ->> 'N')::bigint) FOR one IN tagged
               IF (one.value ->> 'N') SIMILAR TO '-?\d{1,18}']) AS wholes,
           [name FOR name IN ['GSI1PK', 'GSI1SK']
               IF attrs[name] IS NOT NULL AND strings[name] IS NULL] AS mistyped
