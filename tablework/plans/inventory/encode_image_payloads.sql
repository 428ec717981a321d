SELECT bucket_name, object_key, to_base64(body) AS data,
       to_base64(encode('{"type": "base64", "media_type": "image/jpeg", "data": "' || data || '"}'))
           AS payload
FROM stored_objects
WHERE body IS NOT NULL AND regexp_matches(object_key, '\.(jpg|jpeg|png|gif|webp|bmp)$')
