WITH @lake_posts
SELECT
    CASE WHEN post_date IS NOT NULL THEN 'day' WHEN week_start IS NOT NULL THEN 'week'
        WHEN subreddit IS NOT NULL THEN 'subreddit' ELSE 'all' END AS grain,
    subreddit, week_start, post_date AS submission_date,
    count(*) AS posts,
    count(*) FILTER (is_bot) AS bot_posts,
    count(DISTINCT author) FILTER (is_person) AS people,
    sum(greatest(num_comments, 0))::BIGINT AS comment_total,
    sum(greatest(total_awards_received, 0))::BIGINT AS award_total
FROM submissions
GROUP BY ROLLUP (subreddit, week_start, post_date) HAVING count(*) > 0
