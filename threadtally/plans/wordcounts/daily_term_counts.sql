WITH @title_counts
SELECT subreddit, post_date AS submission_date, word, count(*) AS wordcount FROM uses GROUP BY ALL
