WITH @lake_posts,
ids AS (SELECT id FROM captures),
@id_numbers
SELECT
    subreddit, post_mode,
    regexp_replace(arg_max(id, id_number), '^0+(.)', '\1') AS max_id,
    max(id_number) AS max_id_number,
    max(created_utc) AS max_created_utc,
    max(created_utc) - 1 AS next_after_utc,
    count(DISTINCT id) AS posts
FROM captures JOIN id_numbers USING (id)
GROUP BY ALL
