WITH @stored_counts,
judged AS (
    SELECT * FROM day_counts
    QUALIFY submission_date >= min(submission_date) OVER (PARTITION BY subreddit) + 14
        AND wordcount >= 5
),
baselines AS (
    SELECT
        d.subreddit, d.word, d.submission_date, d.wordcount,
        avg(coalesce(b.wordcount, 0)) AS baseline_mean,
        greatest(stddev_pop(coalesce(b.wordcount, 0)), 1) AS spread
    FROM (SELECT *, submission_date - unnest(range(1, 15))::INT AS earlier FROM judged) d
    LEFT JOIN day_counts b
        ON b.subreddit = d.subreddit AND b.word = d.word AND b.submission_date = earlier
    GROUP BY ALL
)
SELECT *, (wordcount - baseline_mean) / spread AS z_score
FROM baselines WHERE round(z_score, 6) >= 3
