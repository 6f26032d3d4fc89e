-- vocabulary and daily_counts: the weekly vocabularies of source_posts, and their daily counts.
texts AS (
    SELECT post_mode, subreddit, week_start, post_text, min(post_date) AS post_date
    FROM source_posts WHERE NOT is_bot GROUP BY ALL
),
@text_words,
uses AS (
    SELECT post_mode, subreddit, week_start, post_date, post_text, unnest(terms) AS word FROM worded
),
vocabulary AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY post_mode, subreddit, week_start ORDER BY occurrences DESC, word
        )::INT - 1 AS term_index
    FROM (
        SELECT
            post_mode, subreddit, week_start, word,
            count(DISTINCT post_text) AS titles, count(*) AS occurrences
        FROM uses GROUP BY ALL
    )
    WHERE titles >= 3
    QUALIFY term_index < 262144
),
daily_counts AS (
    SELECT post_mode, subreddit, week_start, post_date, word, term_index, count(*) AS wordcount
    FROM uses JOIN vocabulary USING (post_mode, subreddit, week_start, word)
    GROUP BY ALL
)
