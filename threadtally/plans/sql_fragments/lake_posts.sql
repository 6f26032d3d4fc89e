-- captures: every lake row of both modes. posts: the latest capture of each post.
captures AS (
    SELECT
        *,
        make_timestamp(created_utc * 1000000)::DATE AS post_date,
        post_date - dayofweek(post_date)::INT AS week_start,
        coalesce(contains(author, 'AutoModerator'), false) AS is_bot,
        coalesce(author NOT IN ('', '[deleted]'), false) AND NOT is_bot AS is_person
    FROM (
        SELECT 'submission' AS post_mode, title AS post_text, * FROM lake_submissions
        UNION ALL BY NAME
        SELECT 'comment' AS post_mode, body AS post_text, * FROM lake_comments
    )
),
posts AS (
    SELECT * FROM captures
    QUALIFY row_number() OVER (PARTITION BY post_mode, id ORDER BY retrieved_utc DESC) = 1
),
submissions AS (SELECT * FROM posts WHERE post_mode = 'submission'),
comments AS (SELECT * FROM posts WHERE post_mode = 'comment')
