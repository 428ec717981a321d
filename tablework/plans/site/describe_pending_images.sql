WITH {{site}},
ledger AS (FROM link_ledger WHERE status = 'INFERENCE_REQUIRED'),
{{link_contexts}}
SELECT article_path, rel_img_path,
       coalesce(answer, link_ledger.new_alt_text) AS new_alt_text,
       coalesce(answer_link, link_ledger.new_link_md) AS new_link_md,
       if(answer IS NULL, link_ledger.status, 'READY_TO_UPDATE') AS status
FROM link_ledger LEFT JOIN link_contexts USING (article_path, rel_img_path)
