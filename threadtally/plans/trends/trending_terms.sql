WITH @stored_counts,
earlier AS (
    SELECT subreddit, word, week_start + 7 AS week_start, week_count AS earlier_count
    FROM week_counts
),
compared AS (
    SELECT
        subreddit, week_start, word, week_count,
        coalesce(earlier_count, 0) AS previous_count,
        (week_count + 1) / (previous_count + 1) AS growth
    FROM (SELECT * FROM week_counts SEMI JOIN earlier USING (subreddit, week_start))
    LEFT JOIN earlier USING (subreddit, week_start, word)
)
SELECT
    subreddit, week_start,
    row_number() OVER (
        PARTITION BY subreddit, week_start ORDER BY growth DESC, week_count DESC, word
    )::INT AS term_rank,
    word, week_count, previous_count, growth
FROM compared WHERE week_count > previous_count
QUALIFY term_rank <= 20
