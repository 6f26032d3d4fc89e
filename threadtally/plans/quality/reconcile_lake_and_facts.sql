WITH @lake_posts,
compared AS (
    SELECT
        subreddit, submission_date, id,
        l.id IS NOT NULL AS in_lake,
        count(f.id) AS copies,
        bool_or(
            f.title IS NOT DISTINCT FROM l.title
            AND f.author IS NOT DISTINCT FROM l.author
            AND f.num_comments IS NOT DISTINCT FROM l.num_comments
            AND f.total_awards_received IS NOT DISTINCT FROM l.total_awards_received
        ) AS same
    FROM (SELECT *, post_date AS submission_date FROM submissions) l
    FULL JOIN stored_facts f USING (subreddit, submission_date, id)
    GROUP BY ALL
)
SELECT
    subreddit, submission_date,
    count(*) FILTER (in_lake) AS lake_posts,
    sum(copies)::BIGINT AS stored_rows,
    count(*) FILTER (copies = 0) AS missing_posts,
    count(*) FILTER (NOT in_lake) AS extra_posts,
    sum(greatest(copies - 1, 0))::BIGINT AS surplus_rows,
    count(*) FILTER (in_lake AND copies > 0 AND NOT same) AS stale_posts
FROM compared GROUP BY ALL
