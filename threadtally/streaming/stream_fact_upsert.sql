WITH @lake_posts
SELECT
    id, subreddit, title, author, num_comments, total_awards_received,
    post_date AS submission_date, retrieved_utc
FROM submissions
