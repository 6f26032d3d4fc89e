WITH @parsed_lines
SELECT
    id, post_text AS title, author, created_utc, num_comments, total_awards_received,
    subreddit, file_week,
    coalesce(
        (doc ->> 'retrieved_utc')::BIGINT,
        (doc ->> 'retrieved_on')::BIGINT,
        epoch_ms(landed_at) // 1000
    ) AS retrieved_utc,
    doc ->> 'link_flair_text' AS link_flair_text
FROM lines WHERE post_mode = 'submission' AND reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY id, retrieved_utc)
