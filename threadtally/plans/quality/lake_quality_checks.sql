WITH @lake_posts,
files AS (
    SELECT
        post_mode, subreddit, file_week,
        count(*) AS row_count,
        count(*) - count(DISTINCT id) AS surplus_rows,
        count(*) FILTER (post_text IS NULL OR post_text = '') AS missing_text,
        count(*) FILTER (author IS NULL OR author = '') AS missing_author,
        count(*) FILTER (
            coalesce(total_awards_received, -1) < 0
            OR post_mode = 'submission' AND coalesce(num_comments, -1) < 0
        ) AS bad_counters,
        count(*) FILTER (post_date NOT BETWEEN file_week AND file_week + 6) AS outside_week,
        count(*) FILTER (retrieved_utc < created_utc) AS captured_early
    FROM captures GROUP BY ALL
)
SELECT
    *,
    surplus_rows + missing_text + missing_author + bad_counters + outside_week + captured_early = 0
        AS passed
FROM files
