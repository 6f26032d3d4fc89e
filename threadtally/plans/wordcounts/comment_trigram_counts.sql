WITH @lake_posts,
texts AS (SELECT DISTINCT subreddit, week_start, post_text FROM comments WHERE NOT is_bot),
@text_words
SELECT
    subreddit, week_start, array_to_string(words[i:i + 2], '_') AS phrase,
    count(DISTINCT post_text) AS bodies, count(*) AS occurrences
FROM (SELECT *, unnest(range(1, len(words) - 1)) AS i FROM worded)
GROUP BY ALL HAVING bodies >= 3
