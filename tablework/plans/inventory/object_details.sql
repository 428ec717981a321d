WITH uris AS (
    SELECT DISTINCT try(body ->> 'uri') AS uri,
           split_part(if(starts_with(uri, 's3://'), uri[6:], uri), '/', 1) AS bucket_name,
           if(starts_with(uri, 's3://' || bucket_name || '/'), uri[length(bucket_name) + 7:], uri)
               AS object_key,
           string_split(uri, '/')[-1] AS file_name
    FROM queue_messages
    WHERE try(json_type(body, '$.uri')) = 'VARCHAR'
)
SELECT uris.*, size_bytes IS NOT NULL AS found, size_bytes, content_type,
       found AND size_bytes < 2097152
           AND regexp_matches(file_name, '\.(json|yaml|yml|ini|config|py|js|sh|java|rb|txt)$')
           AS previewable
FROM uris LEFT JOIN stored_objects USING (bucket_name, object_key)
