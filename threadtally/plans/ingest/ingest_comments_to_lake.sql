WITH @parsed_lines
SELECT subreddit, week_start, id, author, created_utc, post_text AS body, total_awards_received
FROM newest_lines WHERE post_mode = 'comment'
