WITH @stored_counts,
calendar AS (
    SELECT
        subreddit, word,
        unnest(generate_series(min(submission_date), max(submission_date), INTERVAL 1 DAY))::DATE
            AS submission_date
    FROM day_counts GROUP BY subreddit, word
),
filled AS (
    SELECT subreddit, word, submission_date, coalesce(wordcount, 0) AS wordcount
    FROM calendar LEFT JOIN day_counts USING (subreddit, word, submission_date)
)
SELECT
    *,
    sum(wordcount) OVER (by_day ROWS 6 PRECEDING) / 7 AS average_7d,
    (sum(wordcount) OVER by_day)::BIGINT AS running_total
FROM filled
WINDOW by_day AS (PARTITION BY subreddit, word ORDER BY submission_date)
