WITH RECURSIVE @title_pairs,
edges AS (
    SELECT subreddit, word, neighbour, count(*) AS weight
    FROM (
        SELECT
            subreddit,
            unnest([first_word, second_word]) AS word,
            unnest([second_word, first_word]) AS neighbour
        FROM adjacent WHERE first_word != second_word
    )
    GROUP BY ALL
),
ranks AS (
    SELECT subreddit, word, sum(weight)::BIGINT AS strength, 1::DOUBLE AS score, 0 AS step
    FROM edges GROUP BY subreddit, word
    UNION ALL
    SELECT
        subreddit, neighbour, sum(weight)::BIGINT,
        0.15 + 0.85 * sum(score * weight / strength), step + 1
    FROM ranks JOIN edges USING (subreddit, word)
    WHERE step < 20
    GROUP BY subreddit, neighbour, step
)
SELECT subreddit, word, strength, score FROM ranks WHERE step = 20
