WITH RECURSIVE {{resolved_links}},
found AS (
    SELECT DISTINCT article_path, path AS rel_img_path, resolved_path AS abs_img_path,
           full_match AS original_link_md, 'INFERENCE_REQUIRED' AS status
    FROM resolved_links
    WHERE alt_text IS NULL AND resolved_path IS NOT NULL
)
SELECT * FROM link_ledger
UNION ALL BY NAME
SELECT * FROM found ANTI JOIN link_ledger USING (article_path, rel_img_path)
