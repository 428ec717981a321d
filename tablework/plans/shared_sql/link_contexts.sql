-- The rows of a table "ledger" with the text around their link and the stand-in model's answer.
link_contexts AS (
    SELECT ledger.*,
           nullif(strpos(text, original_link_md), 0) AS link_start,
           text[greatest(link_start - 1000, 1):link_start + length(original_link_md) + 999]
               AS context,
           'Image ' || sha256(encode(context) || body)[:12] AS answer,
           '![' || answer || '](' || rel_img_path || ')' AS answer_link
    FROM ledger
    LEFT JOIN articles USING (article_path)
    LEFT JOIN site_files ON file = abs_img_path
)
