WITH {{object_folders}},
entries AS (
    SELECT DISTINCT bucket_name, folder, folder || regexp_extract(rest, '^[^/]*/?') AS entry,
           if(contains(rest, '/'), 'folder', 'file') AS kind
    FROM object_folders
)
SELECT *, regexp_extract(entry, '[^/]*/?$') AS label,
       row_number() OVER (PARTITION BY bucket_name, folder ORDER BY kind = 'file', entry)
           AS position
FROM entries
