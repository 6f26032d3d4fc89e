WITH @lake_posts,
texts AS (SELECT post_mode, id, subreddit, post_date, post_text FROM posts WHERE NOT is_bot),
@text_words
SELECT
    token, count(DISTINCT (post_mode, id)) AS posts, count(*) AS occurrences,
    count(DISTINCT subreddit) AS subreddits, min(post_date) AS first_date
FROM (SELECT *, unnest(normalized) AS token FROM worded)
WHERE token NOT IN (
    SELECT form FROM lemma_forms
    UNION SELECT lemma FROM lemma_forms
    UNION SELECT lower(word) FROM stop_words
)
GROUP BY token HAVING count(DISTINCT (post_mode, id)) >= 3
