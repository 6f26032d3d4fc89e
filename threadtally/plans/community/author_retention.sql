WITH @lake_posts,
members AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit, cohort_week) AS cohort_size
    FROM (
        SELECT subreddit, author, min(week_start) AS cohort_week
        FROM posts WHERE is_person GROUP BY ALL
    )
)
SELECT
    subreddit, cohort_week,
    ((week_start - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT author) AS active_people,
    cohort_size,
    active_people / cohort_size AS retention
FROM posts JOIN members USING (subreddit, author)
GROUP BY subreddit, cohort_week, week_start, cohort_size
