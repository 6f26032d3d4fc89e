WITH @lake_posts
SELECT
    s.id, s.subreddit, s.num_comments,
    count(c.id) AS collected_comments,
    count(*) FILTER (c.parent_id = c.link_id) AS top_level_comments,
    count(DISTINCT c.author) FILTER (c.is_person) AS people,
    min(c.created_utc - s.created_utc) AS first_reply_seconds,
    max(c.created_utc - s.created_utc) AS last_reply_seconds
FROM submissions s LEFT JOIN comments c ON c.link_id = 't3_' || s.id
GROUP BY ALL
