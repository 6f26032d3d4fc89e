WITH RECURSIVE @title_pairs,
links AS (
    SELECT subreddit, unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS neighbour
    FROM shared_titles WHERE 10 * titles >= titles_a + titles_b - titles
),
reached AS (
    SELECT subreddit, word, word AS origin FROM links
    UNION
    SELECT subreddit, neighbour, origin
    FROM reached JOIN links USING (subreddit, word) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY subreddit, cluster_word) AS cluster_size
FROM (SELECT subreddit, word, min(origin) AS cluster_word FROM reached GROUP BY ALL)
