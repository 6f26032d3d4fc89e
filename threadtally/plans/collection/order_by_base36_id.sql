WITH @lake_posts,
ids AS (SELECT id FROM submissions),
@id_numbers,
ordered AS (
    SELECT
        id, id_number,
        row_number() OVER by_id AS id_position,
        max(created_utc) OVER by_id > created_utc AS out_of_order
    FROM submissions JOIN id_numbers USING (id)
    WINDOW by_id AS (ORDER BY id_number, id)
)
SELECT id, subreddit, created_utc, id_number, id_position, out_of_order
FROM submissions LEFT JOIN ordered USING (id)
