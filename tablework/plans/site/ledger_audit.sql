WITH {{site}}
SELECT article_path, rel_img_path, status,
       CASE WHEN text IS NULL THEN 'article_gone'
            WHEN file IS NULL THEN 'image_gone'
            WHEN contains(text, if(status = 'UPDATED', new_link_md, original_link_md)) THEN NULL
            WHEN contains(text, original_link_md) THEN 'edit_undone'
            WHEN contains(text, new_link_md) THEN 'already_applied'
            ELSE 'link_gone' END AS finding
FROM link_ledger
LEFT JOIN articles USING (article_path)
LEFT JOIN site_files ON file = abs_img_path
WHERE finding IS NOT NULL
