WITH @page_posts,
@pull_bounds,
last_pages AS (
    SELECT * FROM requests JOIN page_marks USING (request_id)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY pull_id)
),
finished AS (
    SELECT pull_id FROM last_pages l
    ANTI JOIN page_posts p ON p.request_id = l.request_id AND id_number > mark
    WHERE elements IS NOT NULL
),
times AS (
    SELECT pull_id, try_cast(element ->> 'created_utc' AS BIGINT) AS created_utc
    FROM page_posts WHERE json_type(element, '$.created_utc') LIKE '%BIGINT'
)
SELECT
    subreddit, post_mode, start_utc, end_utc,
    count(DISTINCT pull_id) AS pulls,
    greatest(max(created_utc) FILTER (created_utc < end_utc), start_utc) - 1 AS next_after_utc
FROM pulls LEFT JOIN times USING (pull_id)
WHERE end_utc > start_utc
GROUP BY subreddit, post_mode, start_utc, end_utc
HAVING NOT bool_or(pull_id IN (SELECT * FROM finished))
