WITH @parsed_lines
SELECT
    subreddit, post_mode, file_week, id,
    coalesce(post_text, '') AS post_text, coalesce(author, '') AS author,
    created_utc, num_comments, total_awards_received
FROM lines WHERE reason IS NULL
