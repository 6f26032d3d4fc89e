WITH @lake_posts,
marked AS (
    SELECT
        *,
        created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) > 1800
            AS opens
    FROM (
        SELECT DISTINCT author, id, created_utc
        FROM captures WHERE post_mode = 'comment' AND is_person
    )
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author ORDER BY created_utc) AS number
    FROM marked
)
SELECT
    author, min(created_utc) AS session_start_utc, max(created_utc) AS session_end_utc,
    count(*) AS comment_posts
FROM numbered GROUP BY author, number
