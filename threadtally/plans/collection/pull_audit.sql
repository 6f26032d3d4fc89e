WITH @page_posts,
outcomes AS (
    SELECT
        pull_id,
        count(*) AS requests,
        count(*) - count(elements) AS failed_requests,
        arg_max(elements IS NOT NULL AND coalesce(highest, 0) <= mark, request_id) AS finished
    FROM requests
    JOIN page_marks USING (request_id)
    LEFT JOIN (SELECT request_id, max(id_number) AS highest FROM page_posts GROUP BY ALL)
        USING (request_id)
    GROUP BY ALL
),
received AS (
    SELECT pull_id, count(*) AS posts_received, count(DISTINCT id) AS distinct_posts
    FROM page_posts GROUP BY ALL
)
SELECT
    pull_id, subreddit, post_mode,
    coalesce(requests, 0) AS requests,
    coalesce(failed_requests, 0) AS failed_requests,
    coalesce(posts_received, 0) AS posts_received,
    coalesce(distinct_posts, 0) AS distinct_posts,
    coalesce(finished, false) AS finished
FROM api_pulls LEFT JOIN outcomes USING (pull_id) LEFT JOIN received USING (pull_id)
