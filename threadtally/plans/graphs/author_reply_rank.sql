WITH RECURSIVE @lake_posts,
replies AS (
    SELECT c.author AS source, p.author AS target
    FROM comments c JOIN comments p ON c.parent_id = 't1_' || p.id
    WHERE c.is_person AND p.is_person AND c.author != p.author
),
people AS (
    SELECT
        author,
        count(*) FILTER (author = source) AS replies_sent,
        count(*) FILTER (author = target) AS replies_received,
        count(*) OVER () AS n
    FROM (SELECT *, unnest([source, target]) AS author FROM replies)
    GROUP BY author
),
ranks AS (
    SELECT *, 1 / n AS score, 0 AS step FROM people
    UNION ALL
    SELECT
        author, replies_sent, replies_received, n,
        0.15 / n + 0.85 * (coalesce(gained, 0) + sum(if(replies_sent = 0, score, 0)) OVER () / n),
        step + 1
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(score / replies_sent) AS gained
        FROM ranks JOIN replies ON author = source GROUP BY target
    ) ON author = target
    WHERE step < 20
)
SELECT author, replies_sent, replies_received, score FROM ranks WHERE step = 20
