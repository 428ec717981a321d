-- One row per object and folder above it, with the rest of its key.
object_folders AS (
    SELECT bucket_name, object_key, size_bytes,
           left(object_key, cut) AS folder, object_key[cut + 1:] AS rest
    FROM stored_objects, unnest(range(length(object_key) + 1)) AS _(cut)
    WHERE cut = 0 OR object_key[cut] = '/'
)
