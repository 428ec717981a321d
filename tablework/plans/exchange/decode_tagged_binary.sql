WITH RECURSIVE {{tagged_nodes}},
decoded AS (
    SELECT pk, sk, path, try(from_base64(value)) AS bytes, try(decode(bytes)) AS text,
           if(text SIMILAR TO 'FL:[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
              try_cast(text[4:] AS double), NULL) AS float_value,
           if(starts_with(text, 'DT:') AND text[4:] SIMILAR TO {{iso_time}},
              try_cast(text[4:] AS timestamptz), NULL) AS time_value
    FROM leaves
    WHERE tag = 'B' AND within IN ('', '/BS', '/L', '/L/BS')
)
SELECT pk, sk, path,
       CASE WHEN float_value IS NOT NULL THEN 'float'
            WHEN time_value IS NOT NULL THEN 'datetime'
            WHEN hex(bytes)[:6] NOT IN (hex('FL:'), hex('DT:')) THEN 'bytes'
            ELSE 'invalid' END AS kind,
       float_value, time_value, if(kind = 'bytes', hex(bytes), NULL) AS bytes_hex
FROM decoded
