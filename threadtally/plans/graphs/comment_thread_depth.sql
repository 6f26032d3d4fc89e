WITH RECURSIVE @lake_posts,
descent AS (
    SELECT id, id AS root_id, 0 AS depth, parent_id = link_id AS attached
    FROM comments c ANTI JOIN comments p ON c.parent_id = 't1_' || p.id
    UNION ALL
    SELECT c.id, root_id, depth + 1, attached
    FROM descent p JOIN comments c ON c.parent_id = 't1_' || p.id
)
SELECT id, link_id, root_id, depth, branch_size, coalesce(attached, false) AS attached
FROM comments
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS branch_size FROM descent) USING (id)
