WITH @stored_counts
SELECT
    subreddit, submission_date, term_kind,
    row_number() OVER (kind ORDER BY wordcount DESC, word)::INT AS term_rank,
    word, wordcount, wordcount / sum(wordcount) OVER kind AS share
FROM (SELECT *, if(contains(word, '_'), 'pair', 'word') AS term_kind FROM day_counts)
WINDOW kind AS (PARTITION BY subreddit, submission_date, term_kind)
QUALIFY term_rank <= 10
