WITH @title_counts
SELECT subreddit, word, wordcount, post_date AS submission_date FROM daily_counts
