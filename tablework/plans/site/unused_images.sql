WITH RECURSIVE {{resolved_links}}
SELECT file AS image_path, size_bytes
FROM site_files ANTI JOIN resolved_links ON resolved_path = file
WHERE regexp_matches(file, '\.(jpg|jpeg|png|gif|webp|bmp)$')
