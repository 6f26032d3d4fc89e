WITH @title_counts,
earlier AS (SELECT subreddit, week_start + 7 AS week_start, word, true AS known FROM vocabulary)
SELECT
    subreddit, week_start, count(*) AS occurrences, count(known) AS covered,
    count(known) / count(*) AS coverage,
    count(DISTINCT term_index) FILTER (known IS NULL) AS new_terms
FROM uses
LEFT JOIN earlier USING (subreddit, week_start, word)
LEFT JOIN vocabulary USING (subreddit, week_start, word)
GROUP BY ALL
