WITH @lake_posts,
members AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS people
    FROM (SELECT DISTINCT subreddit, author FROM posts WHERE is_person)
),
pairs AS (
    SELECT
        a.subreddit, b.subreddit AS other_subreddit, a.people, b.people AS other_people,
        count(*) AS shared_people, count(*) / (a.people + b.people - count(*)) AS jaccard
    FROM members a JOIN members b ON a.author = b.author AND a.subreddit != b.subreddit
    GROUP BY 1, 2, 3, 4
)
SELECT
    subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY jaccard DESC, other_subreddit)::INT
        AS overlap_rank,
    other_subreddit, people, other_people, shared_people, jaccard
FROM pairs QUALIFY overlap_rank <= 10
