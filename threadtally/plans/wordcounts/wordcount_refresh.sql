WITH @title_counts
SELECT subreddit, word, wordcount, post_date AS submission_date FROM daily_counts
UNION ALL
SELECT subreddit, word, wordcount, submission_date
FROM stored_wordcounts w
ANTI JOIN submissions s
    ON s.subreddit = w.subreddit AND week_start = submission_date - dayofweek(submission_date)::INT
