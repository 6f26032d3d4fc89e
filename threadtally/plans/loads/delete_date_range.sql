SELECT
    table_name, subreddit, submission_date,
    count(*) AS row_count, sum(coalesce(measure, 0))::BIGINT AS total
FROM (
    SELECT 'facts' AS table_name, subreddit, submission_date, num_comments AS measure
    FROM stored_facts
    UNION ALL
    SELECT 'wordcounts', subreddit, submission_date, wordcount FROM stored_wordcounts
)
WHERE submission_date NOT BETWEEN DATE '2022-03-06' AND DATE '2022-03-12'
GROUP BY ALL
