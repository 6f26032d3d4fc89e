WITH @lake_posts,
source_posts AS (SELECT * FROM comments),
@weekly_counts
SELECT subreddit, word, wordcount, post_date AS comment_date FROM daily_counts
