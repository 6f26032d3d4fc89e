-- adjacent and shared_titles: the word pairs of each subreddit's distinct titles.
@lake_posts,
texts AS (SELECT DISTINCT subreddit, post_text FROM submissions WHERE NOT is_bot),
@text_words,
adjacent AS (
    SELECT subreddit, words[i] AS first_word, words[i + 1] AS second_word
    FROM (SELECT subreddit, words, unnest(range(1, len(words))) AS i FROM worded)
),
holdings AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit, word) AS holders
    FROM (SELECT DISTINCT subreddit, post_text, unnest(words) AS word FROM worded)
),
shared_titles AS (
    SELECT
        subreddit, a.word AS word_a, b.word AS word_b, count(*) AS titles,
        a.holders AS titles_a, b.holders AS titles_b
    FROM holdings a JOIN holdings b USING (subreddit, post_text)
    WHERE a.word < b.word
    GROUP BY ALL HAVING count(*) >= 3
)
