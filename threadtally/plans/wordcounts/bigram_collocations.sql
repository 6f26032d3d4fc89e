WITH @title_pairs
SELECT
    *,
    occurrences * sum(occurrences) OVER (PARTITION BY subreddit)
        / sum(occurrences) OVER (PARTITION BY subreddit, first_word)
        / sum(occurrences) OVER (PARTITION BY subreddit, second_word) AS lift
FROM (SELECT *, count(*) AS occurrences FROM adjacent GROUP BY ALL)
QUALIFY occurrences >= 3
