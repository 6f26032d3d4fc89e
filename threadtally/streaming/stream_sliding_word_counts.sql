WITH @lake_posts,
texts AS (SELECT * FROM captures WHERE post_mode = 'comment' AND NOT is_bot),
@text_words,
windowed AS (
    SELECT *, (floor(created_utc / 21600)::BIGINT - unnest(range(4))) * 21600 AS window_start_utc
    FROM (SELECT subreddit, id, created_utc, unnest(words) AS word FROM worded)
)
SELECT subreddit, window_start_utc, word, count(DISTINCT id) AS comment_posts
FROM windowed GROUP BY ALL HAVING comment_posts >= 3
