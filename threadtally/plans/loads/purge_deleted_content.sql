WITH @lake_posts,
markers AS (
    SELECT
        post_mode, id,
        if(author = '[deleted]', author, NULL) AS no_author,
        if(
            post_mode = 'submission' AND post_text = '[deleted by user]'
                OR post_mode = 'comment' AND post_text IN ('[deleted]', '[removed]'),
            post_text, NULL
        ) AS no_text
    FROM posts
),
earlier (table_name, post_mode, subreddit, id, retrieved_utc, old_author, old_text) AS (
    SELECT 'lake_' || post_mode || 's', post_mode, subreddit, id, retrieved_utc, author, post_text
    FROM captures
    UNION ALL
    SELECT 'stored_facts', 'submission', subreddit, id, NULL, author, title FROM stored_facts
)
SELECT
    table_name, subreddit, id, retrieved_utc,
    coalesce(no_author, old_author) AS author, coalesce(no_text, old_text) AS post_text,
    author IS DISTINCT FROM old_author OR post_text IS DISTINCT FROM old_text AS changed
FROM earlier LEFT JOIN markers USING (post_mode, id)
