requests AS (
    SELECT *,
           {{key_texts}},
           pk IS NOT NULL AND sk IS NOT NULL AS has_key,
           row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           {{attribute_views}}
    FROM (SELECT * REPLACE (coalesce(attrs, MAP {}) AS attrs) FROM item_requests)
)
