WITH @title_counts
SELECT
    subreddit, post_date AS submission_date, vocabulary_size,
    list(term_index ORDER BY term_index) AS term_indexes,
    list(wordcount ORDER BY term_index) AS term_counts
FROM daily_counts
JOIN (SELECT subreddit, week_start, count(*)::INT AS vocabulary_size FROM vocabulary GROUP BY ALL)
    USING (subreddit, week_start)
GROUP BY ALL
