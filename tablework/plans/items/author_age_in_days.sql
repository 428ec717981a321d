WITH {{items}}
SELECT pk[8:] AS author,
       try_cast(regexp_extract(strings['Birthday'], '^\d{4}-\d\d-\d\d$') AS date) AS birthday,
       (DATE '2024-04-01' - birthday)::int AS age_in_days
FROM items
WHERE starts_with(pk, 'AUTHOR#') AND sk = 'METADATA'
