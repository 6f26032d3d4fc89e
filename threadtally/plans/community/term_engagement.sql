WITH @lake_posts,
texts AS (SELECT * FROM submissions WHERE NOT is_bot),
@text_words
SELECT
    subreddit, word,
    count(*) AS posts,
    avg(num_comments) FILTER (num_comments >= 0) AS mean_comments,
    max(num_comments) FILTER (num_comments >= 0) AS max_comments,
    sum(greatest(total_awards_received, 0))::BIGINT AS awards
FROM (SELECT *, unnest(list_distinct(terms)) AS word FROM worded)
GROUP BY ALL HAVING count(*) >= 3
