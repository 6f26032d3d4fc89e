-- day_counts and week_counts: the stored counts without repeats, by day and by week.
day_counts AS (
    SELECT subreddit, word, submission_date, max(wordcount) AS wordcount
    FROM stored_wordcounts WHERE wordcount > 0 GROUP BY ALL
),
week_counts AS (
    SELECT
        subreddit, word, submission_date - dayofweek(submission_date)::INT AS week_start,
        sum(wordcount)::BIGINT AS week_count
    FROM day_counts GROUP BY ALL
)
