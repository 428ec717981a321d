map_from_entries([(one.key, one.value ->> 'S') FOR one IN map_entries(item_key)
               IF len(try(json_keys(one.value))) = 1]) AS key_texts,
           key_texts['PK'] AS pk,
           key_texts['SK'] AS sk
