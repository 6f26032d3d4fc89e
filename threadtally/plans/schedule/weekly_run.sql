WITH @parsed_lines,
source_posts AS (
    SELECT * FROM lines
    WHERE post_mode = 'submission' AND post_date BETWEEN DATE '2022-03-13' AND DATE '2022-03-19'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY subreddit, id)
),
@weekly_counts
SELECT subreddit, post_date AS submission_date, word, wordcount, day_posts
FROM daily_counts
JOIN (SELECT subreddit, post_date, count(*) AS day_posts FROM source_posts GROUP BY ALL)
    USING (subreddit, post_date)
