WITH @lake_posts,
runs AS (
    SELECT 'stocks' AS subreddit, DATE '2022-03-06' AS file_week
    UNION SELECT subreddit, file_week FROM lake_submissions WHERE file_week = DATE '2022-03-13'
),
source_posts AS (
    SELECT * FROM captures JOIN runs USING (subreddit, file_week)
    WHERE post_mode = 'submission' AND week_start = file_week
    QUALIFY row_number() OVER (
        PARTITION BY subreddit, file_week, id ORDER BY retrieved_utc DESC
    ) = 1
),
@weekly_counts,
earlier (table_name, subreddit, submission_date, item, amount) AS (
    SELECT 'facts', subreddit, submission_date, id, num_comments FROM stored_facts
    UNION ALL
    SELECT 'wordcounts', subreddit, submission_date, word, wordcount FROM stored_wordcounts
)
SELECT * FROM earlier e
WHERE NOT EXISTS (
    SELECT * FROM runs r
    WHERE r.subreddit = e.subreddit AND submission_date BETWEEN file_week AND file_week + 6
)
UNION ALL SELECT 'facts', subreddit, post_date, id, num_comments FROM source_posts
UNION ALL SELECT 'wordcounts', subreddit, post_date, word, wordcount FROM daily_counts
