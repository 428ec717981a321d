WITH {{items}}
SELECT strings['GSI1PK'] AS gsi1pk, strings['GSI1SK'] AS gsi1sk, pk, sk, listed AS attrs
FROM items
WHERE gsi1pk IS NOT NULL AND gsi1sk IS NOT NULL
