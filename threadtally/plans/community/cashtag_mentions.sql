-- Texts are cut at each dollar sign. A mention is a piece that opens with a symbol and follows
-- no letter or digit.
WITH @lake_posts,
pieces AS (
    SELECT *, unnest(range(2, len(parts) + 1)) AS i
    FROM (SELECT *, string_split(post_text, '$') AS parts FROM posts WHERE NOT is_bot)
),
mentions AS (
    SELECT *, upper(regexp_extract(parts[i], '^([A-Za-z]{1,5})([^A-Za-z0-9]|$)', 1)) AS symbol
    FROM pieces WHERE NOT regexp_matches(parts[i - 1], '[A-Za-z0-9]$')
)
SELECT
    subreddit, post_date, symbol,
    count(*) AS mentions,
    count(DISTINCT id) FILTER (post_mode = 'submission') AS submissions,
    count(DISTINCT id) FILTER (post_mode = 'comment') AS comment_posts
FROM mentions WHERE symbol != '' GROUP BY ALL
