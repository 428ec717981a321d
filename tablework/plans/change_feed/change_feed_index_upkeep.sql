WITH {{replica}}
SELECT strings['GSI1PK'] AS gsi1pk, strings['GSI1SK'] AS gsi1sk, pk, sk, strings['Title'] AS title
FROM replica
WHERE gsi1pk IS NOT NULL AND gsi1sk IS NOT NULL
