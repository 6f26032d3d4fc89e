WITH @lake_posts,
compared AS (
    SELECT
        s.id,
        count(f.id) AS replaced,
        bool_and(
            f.title IS NOT DISTINCT FROM s.title
            AND f.author IS NOT DISTINCT FROM s.author
            AND f.num_comments IS NOT DISTINCT FROM s.num_comments
            AND f.total_awards_received IS NOT DISTINCT FROM s.total_awards_received
            AND f.submission_date = s.post_date
        ) AS same
    FROM submissions s LEFT JOIN stored_facts f ON f.subreddit = s.subreddit AND f.id = s.id
    GROUP BY s.id
)
SELECT
    subreddit, id, title, author, num_comments, total_awards_received, post_date AS submission_date,
    CASE WHEN replaced = 0 THEN 'inserted' WHEN replaced = 1 AND same THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM submissions JOIN compared USING (id)
UNION ALL
SELECT subreddit, id, title, author, num_comments, total_awards_received, submission_date, 'kept'
FROM stored_facts ANTI JOIN submissions USING (subreddit, id)
