WITH {{site}}
SELECT file AS path, string_split(file, '/')[-1] AS file_name, octet_length(body) AS size_bytes
FROM site_files
