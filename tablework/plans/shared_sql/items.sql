items AS (
    SELECT *,
           {{attribute_views}}
    FROM keyed_items
)
