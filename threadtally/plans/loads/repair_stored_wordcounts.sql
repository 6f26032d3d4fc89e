SELECT subreddit, submission_date, word, max(wordcount) AS wordcount, count(*) AS copies
FROM stored_wordcounts GROUP BY ALL
