WITH @parsed_lines,
source_posts AS (
    SELECT * FROM lines WHERE post_date BETWEEN DATE '2022-03-06' AND DATE '2022-04-30'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY subreddit, post_mode, week_start, id)
),
@weekly_counts
SELECT
    subreddit, post_mode, post_date, posts,
    count(word) AS terms, coalesce(sum(wordcount), 0)::BIGINT AS occurrences
FROM (SELECT subreddit, post_mode, post_date, count(*) AS posts FROM source_posts GROUP BY ALL)
LEFT JOIN daily_counts USING (subreddit, post_mode, post_date)
GROUP BY ALL
