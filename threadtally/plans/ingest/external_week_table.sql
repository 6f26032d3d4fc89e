SELECT id, title, author, created_utc, num_comments, total_awards_received
FROM lake_submissions WHERE subreddit = 'stocks' AND file_week = DATE '2022-03-13'
