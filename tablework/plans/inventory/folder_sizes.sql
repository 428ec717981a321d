WITH {{object_folders}}
SELECT bucket_name, folder, (len(string_split(folder, '/')) - 1)::int AS depth, count(*) AS objects,
       count(*) FILTER (NOT contains(rest, '/')) AS direct_objects,
       sum(size_bytes)::bigint AS total_bytes
FROM object_folders
GROUP BY bucket_name, folder
