WITH @lake_posts
SELECT
    id, subreddit, week_start, post_date AS submission_date, title, author,
    count(*) OVER (PARTITION BY subreddit, week_start, title) AS copies
FROM submissions WHERE NOT is_bot
QUALIFY row_number() OVER (
    PARTITION BY subreddit, week_start, title ORDER BY created_utc, length(id), id
) = 1
