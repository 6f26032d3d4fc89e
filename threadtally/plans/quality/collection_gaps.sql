WITH @lake_posts
SELECT
    post_mode, subreddit,
    lag(created_utc) OVER in_time AS gap_start_utc,
    created_utc AS gap_end_utc,
    gap_end_utc - gap_start_utc AS gap_seconds,
    greatest(post_date - lag(post_date) OVER in_time - 1, 0) AS empty_days
FROM captures
WINDOW in_time AS (PARTITION BY post_mode, subreddit ORDER BY created_utc)
QUALIFY gap_seconds > 21600
