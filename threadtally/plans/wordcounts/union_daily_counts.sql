WITH @lake_posts,
source_posts AS (SELECT * FROM posts),
@weekly_counts
SELECT
    subreddit, post_date, word,
    sum(if(post_mode = 'submission', wordcount, 0))::BIGINT AS title_count,
    sum(if(post_mode = 'comment', wordcount, 0))::BIGINT AS comment_count,
    sum(wordcount)::BIGINT AS wordcount
FROM daily_counts GROUP BY ALL
