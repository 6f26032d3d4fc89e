WITH @stored_counts,
totals AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY word) AS subreddits,
        count(DISTINCT subreddit) OVER () AS everywhere,
        total * ln(everywhere / subreddits) AS score
    FROM (SELECT subreddit, word, sum(wordcount)::BIGINT AS total FROM day_counts GROUP BY ALL)
)
SELECT
    subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY round(score, 6) DESC, word)::INT
        AS term_rank,
    word, total, subreddits, score
FROM totals WHERE subreddits < everywhere
QUALIFY term_rank <= 20
