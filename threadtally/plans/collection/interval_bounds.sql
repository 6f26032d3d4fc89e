WITH @pull_bounds,
@lake_posts,
readable AS (
    SELECT
        pull_id,
        make_timestamp(start_utc * 1000000)::DATE AS first_day,
        make_timestamp(end_utc * 1000000)::DATE - 1 AS last_day,
        dayofweek(first_day) = 0 AND start_utc % 86400 = 0 AND end_utc - start_utc = 604800
            AS whole_week,
        (
            SELECT count(DISTINCT id) FROM captures c
            WHERE c.subreddit = p.subreddit AND c.post_mode = p.post_mode
                AND created_utc >= start_utc AND created_utc < end_utc
        ) AS lake_posts
    FROM pulls p WHERE end_utc > start_utc
)
SELECT pull_id, start_utc, end_utc, first_day, last_day, whole_week, lake_posts
FROM pulls LEFT JOIN readable USING (pull_id)
