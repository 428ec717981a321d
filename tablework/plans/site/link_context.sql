WITH {{site}},
ledger AS (FROM link_ledger),
{{link_contexts}}
SELECT article_path, rel_img_path, link_start::int AS link_start, context FROM link_contexts
