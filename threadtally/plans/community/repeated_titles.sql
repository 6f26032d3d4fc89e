WITH @lake_posts
SELECT
    title,
    count(*) AS posts,
    count(DISTINCT subreddit) AS subreddits,
    count(DISTINCT week_start) AS weeks,
    count(DISTINCT author) AS authors,
    first(id ORDER BY created_utc, length(id), id) AS first_id,
    first(subreddit ORDER BY created_utc, length(id), id) AS first_subreddit,
    min(created_utc) AS first_utc,
    max(created_utc) AS last_utc
FROM submissions WHERE NOT is_bot AND title != ''
GROUP BY title HAVING count(*) >= 2
