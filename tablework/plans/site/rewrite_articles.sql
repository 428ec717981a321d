WITH {{site}},
replacements AS (
    SELECT article_path, rel_img_path, original_link_md AS old_link, new_link_md AS new_link
    FROM link_ledger
    WHERE status = 'READY_TO_UPDATE' AND new_link_md IS NOT NULL
),
{{rewritten}}
SELECT * FROM rewritten
