WITH {{replica}}
SELECT pk, sk, listed AS attrs, sequence_number FROM replica WHERE listed IS NOT NULL
