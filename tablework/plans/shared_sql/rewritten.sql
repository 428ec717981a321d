-- The articles after each row of a table "replacements" has been applied in order of path.
rewritten AS (
    SELECT article_path,
           list_reduce([[text]] || steps,
                       lambda so_far, step: [replace(so_far[1], step[1], step[2])])[1] AS new_text,
           len(steps) AS links_updated
    FROM articles
    JOIN (
        SELECT article_path, list([old_link, new_link] ORDER BY rel_img_path) AS steps
        FROM replacements
        GROUP BY ALL
    ) USING (article_path)
)
