-- lines: each archive line with its post fields and the first reason for which it is invalid.
line_objects AS (
    SELECT
        *,
        CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{')
            THEN json_text END::JSON AS doc,
        CASE post_mode
            WHEN 'submission' THEN
                ['id', 'title', 'author', 'created_utc', 'num_comments', 'total_awards_received']
            WHEN 'comment' THEN ['id', 'author', 'created_utc', 'body', 'total_awards_received']
        END AS required
    FROM archive_lines
),
line_fields AS (
    SELECT
        *,
        list_sort([k FOR k IN required IF NOT list_contains(json_keys(doc), k)]) AS absent,
        CASE WHEN json_type(doc, '$.id') = 'VARCHAR'
            AND regexp_full_match(doc ->> 'id', '[0-9a-z]{1,12}') THEN doc ->> 'id' END AS id,
        CASE WHEN json_type(doc, '$.created_utc') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'created_utc' AS BIGINT) END AS created_utc,
        CASE WHEN post_mode = 'submission' AND json_type(doc, '$.num_comments') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'num_comments' AS BIGINT) END AS num_comments,
        CASE WHEN json_type(doc, '$.total_awards_received') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'total_awards_received' AS BIGINT) END AS total_awards_received,
        doc ->> 'author' AS author,
        CASE post_mode WHEN 'submission' THEN doc ->> 'title' ELSE doc ->> 'body' END AS post_text
    FROM line_objects
),
lines AS (
    SELECT
        *,
        CASE
            WHEN required IS NULL THEN 'unknown_mode'
            WHEN doc IS NULL THEN 'not_an_object'
            WHEN len(absent) > 0 THEN 'missing_key'
            WHEN id IS NULL THEN 'bad_id'
            WHEN coalesce(created_utc, -1) NOT BETWEEN 0 AND 9999999999 THEN 'bad_time'
        END AS reason,
        CASE WHEN reason IS NULL THEN DATE '1970-01-01' + (created_utc // 86400)::INT END
            AS post_date,
        post_date - dayofweek(post_date)::INT AS week_start,
        coalesce(contains(author, 'AutoModerator'), false) AS is_bot
    FROM line_fields
),
newest_lines AS (
    SELECT * FROM lines WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY subreddit, post_mode, id)
)
