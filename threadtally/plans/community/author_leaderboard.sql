WITH @lake_posts
SELECT
    subreddit,
    row_number() OVER (
        PARTITION BY subreddit
        ORDER BY count(*) DESC, sum(greatest(total_awards_received, 0)) DESC, author
    )::INT AS author_rank,
    author,
    count(*) FILTER (post_mode = 'submission') AS submissions,
    count(*) FILTER (post_mode = 'comment') AS comment_posts,
    sum(greatest(total_awards_received, 0))::BIGINT AS awards,
    count(DISTINCT post_date) AS active_days,
    count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share
FROM posts WHERE is_person
GROUP BY subreddit, author
QUALIFY author_rank <= 100
