WITH RECURSIVE {{resolved_links}},
ledger AS (
    SELECT article_path, path AS rel_img_path, resolved_path AS abs_img_path,
           arg_min(full_match, line_no) AS original_link_md
    FROM resolved_links
    WHERE resolved_path IS NOT NULL
    GROUP BY ALL
),
{{link_contexts}},
replacements AS (
    SELECT article_path, rel_img_path, original_link_md AS old_link, answer_link AS new_link
    FROM link_contexts
),
{{rewritten}}
SELECT * FROM rewritten
