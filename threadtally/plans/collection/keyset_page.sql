WITH @lake_posts,
page AS (
    SELECT
        subreddit,
        row_number() OVER (PARTITION BY subreddit ORDER BY created_utc, length(id), id)::INT
            AS page_position,
        id, created_utc, title, author
    FROM submissions WHERE created_utc > 1646524800
    QUALIFY page_position <= 1000
)
SELECT *, max(created_utc) OVER (PARTITION BY subreddit) - 1 AS next_cursor FROM page
