WITH @stored_counts,
shares AS (
    SELECT
        subreddit, week_start, word,
        week_count / sum(week_count) OVER (PARTITION BY subreddit, week_start) AS share
    FROM week_counts
),
earlier AS (
    SELECT subreddit, week_start + 7 AS week_start, word, share AS earlier_share FROM shares
)
SELECT
    subreddit, week_start,
    count(share + earlier_share) AS shared_terms,
    count(*) - count(earlier_share) AS new_terms,
    count(*) - count(share) AS dropped_terms,
    shared_terms / count(*) AS jaccard,
    sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS drift
FROM shares FULL JOIN earlier USING (subreddit, week_start, word)
GROUP BY subreddit, week_start
HAVING count(share) > 0 AND count(earlier_share) > 0
