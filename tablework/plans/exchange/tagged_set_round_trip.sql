WITH deliveries AS (
    SELECT client_id, (arrived_at AT TIME ZONE 'UTC')::date AS visit_date, url,
           (epoch_us(arrived_at)::decimal(19, 0) * 0.000001)::decimal(38, 6) AS seconds
    FROM page_views
    WHERE client_id IS NOT NULL
)
SELECT client_id, visit_date, 'arrivals' AS attribute, 'NS' AS tag, seconds::varchar AS member,
       seconds AS number_back
FROM deliveries
UNION
SELECT client_id, visit_date, 'pages', 'SS', url, NULL
FROM deliveries
WHERE url IS NOT NULL
UNION
SELECT client_id, visit_date, 'pages', 'NULL', NULL, NULL
FROM deliveries
GROUP BY client_id, visit_date
HAVING count(url) = 0
