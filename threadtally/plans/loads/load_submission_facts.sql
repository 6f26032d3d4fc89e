WITH @lake_posts
SELECT subreddit, id, title, author, num_comments, total_awards_received, submission_date
FROM stored_facts f
WHERE NOT EXISTS (
    SELECT * FROM (SELECT DISTINCT subreddit, file_week FROM lake_submissions) l
    WHERE l.subreddit = f.subreddit AND submission_date BETWEEN file_week AND file_week + 6
)
UNION ALL
SELECT subreddit, id, title, author, num_comments, total_awards_received, post_date
FROM captures WHERE post_mode = 'submission' AND post_date BETWEEN file_week AND file_week + 6
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) = 1
