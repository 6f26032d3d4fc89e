WITH @parsed_lines
SELECT
    subreddit, post_mode, id, week_start, post_text, author, created_utc, num_comments,
    total_awards_received
FROM newest_lines
