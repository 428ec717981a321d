SELECT event_id,
       concat('[', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S'), '+00:00] - ',
              event_name, ' - ',
              array_to_string([
                  one.key || '='
                  || if(try(json_type(one.value, '$.*')) = ['VARCHAR'],
                        (one.value ->> '$.*')[1], '')
                  FOR one IN list_sort(map_entries(item_key))
              ], ', ')) AS summary
FROM change_records
