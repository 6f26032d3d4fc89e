WITH @lake_posts,
placed AS (
    SELECT
        subreddit, id, num_comments,
        dayofweek(post_date) + 1 AS day_of_week,
        hour(make_timestamp(created_utc * 1000000)) AS hour_of_day
    FROM submissions WHERE NOT is_bot
),
weekdays AS (
    SELECT subreddit, count(*) AS total, unnest(range(1, 8))::INT AS day_of_week
    FROM placed GROUP BY subreddit
),
cells AS (SELECT *, unnest(range(24))::INT AS hour_of_day FROM weekdays)
SELECT
    subreddit, cells.day_of_week, cells.hour_of_day,
    count(id) AS posts,
    count(id) / max(total) AS share,
    median(num_comments) FILTER (num_comments >= 0) AS median_comments
FROM cells LEFT JOIN placed USING (subreddit, day_of_week, hour_of_day)
GROUP BY ALL
