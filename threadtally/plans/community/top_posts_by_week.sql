WITH @lake_posts
SELECT
    subreddit, week_start,
    row_number() OVER (
        PARTITION BY subreddit, week_start
        ORDER BY num_comments DESC NULLS LAST, total_awards_received DESC NULLS LAST, length(id), id
    )::INT AS post_rank,
    id, title, author, num_comments, total_awards_received
FROM submissions WHERE NOT is_bot
QUALIFY post_rank <= 10
