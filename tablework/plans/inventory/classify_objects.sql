SELECT bucket_name, object_key,
       CASE WHEN ends_with(object_key, '/') THEN 'folder'
            WHEN ending IN ('json', 'py', 'yaml', 'yml') THEN 'code'
            WHEN ending IN ('zip', 'gz', 'tar') THEN 'archive'
            WHEN ending = 'txt' THEN 'text'
            WHEN ending = 'pdf' THEN 'pdf'
            WHEN ending IN ('csv', 'parquet', 'avro') THEN 'tabular'
            WHEN ending IN ('jpg', 'jpeg', 'png', 'gif', 'webp', 'bmp') THEN 'image'
            ELSE 'other' END AS kind,
       size_bytes < 2097152
           AND ending SIMILAR TO 'json|yaml|yml|ini|config|py|js|sh|java|rb|txt' AS previewable
FROM (SELECT *, regexp_extract(object_key, '\.([^.]*)$', 1) AS ending FROM stored_objects)
