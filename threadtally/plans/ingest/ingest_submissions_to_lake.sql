WITH @parsed_lines
SELECT
    subreddit, week_start, id, post_text AS title, author, created_utc, num_comments,
    total_awards_received
FROM newest_lines WHERE post_mode = 'submission'
