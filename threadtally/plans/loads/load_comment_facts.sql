WITH @lake_posts
SELECT subreddit, id, author, body, total_awards_received, post_date AS comment_date
FROM captures WHERE post_mode = 'comment' AND post_date BETWEEN file_week AND file_week + 6
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) = 1
