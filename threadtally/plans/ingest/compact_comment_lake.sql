WITH @lake_posts
SELECT
    id, author, created_utc, body, total_awards_received, subreddit, week_start AS file_week,
    retrieved_utc, link_id, parent_id, captures
FROM comments
JOIN (SELECT id, count(DISTINCT retrieved_utc) AS captures FROM lake_comments GROUP BY id)
    USING (id)
