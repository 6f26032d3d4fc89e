WITH @lake_posts
SELECT
    subreddit,
    floor(created_utc / 3600)::BIGINT * 3600 AS hour_start_utc,
    count(*) FILTER (post_mode = 'submission') AS submissions,
    count(*) FILTER (post_mode = 'comment') AS comment_posts,
    max(created_utc) AS last_created_utc
FROM (SELECT DISTINCT post_mode, subreddit, id, created_utc FROM captures)
GROUP BY ALL
