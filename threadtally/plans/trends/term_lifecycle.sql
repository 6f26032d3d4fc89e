WITH @stored_counts,
streaks AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit, word, island) AS streak
    FROM (
        SELECT
            *,
            submission_date
                - row_number() OVER (PARTITION BY subreddit, word ORDER BY submission_date)::INT
                AS island
        FROM day_counts
    )
)
SELECT
    subreddit, word,
    min(submission_date) AS first_date,
    max(submission_date) AS last_date,
    count(*) AS active_days,
    sum(wordcount)::BIGINT AS total,
    first(submission_date ORDER BY wordcount DESC, submission_date) AS peak_date,
    max(wordcount) AS peak_count,
    max(streak) AS longest_streak
FROM streaks GROUP BY ALL
