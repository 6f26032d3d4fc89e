WITH @lake_posts,
firsts AS (
    SELECT *, retrieved_utc - created_utc AS delay FROM captures
    QUALIFY row_number() OVER (PARTITION BY post_mode, id ORDER BY retrieved_utc) = 1
)
SELECT
    post_mode, subreddit, week_start,
    count(*) AS posts,
    count(*) FILTER (retrieved_utc >= epoch(week_start + 7)) AS late_posts,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
    max(delay) AS max_lag,
    late_posts > 0 AS needs_rerun
FROM firsts GROUP BY post_mode, subreddit, week_start
