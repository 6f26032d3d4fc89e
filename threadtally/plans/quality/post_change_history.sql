WITH changes AS (
    SELECT
        *,
        lag(state) OVER (PARTITION BY id ORDER BY retrieved_utc) IS DISTINCT FROM state AS opens
    FROM (
        SELECT DISTINCT *, (title, author, num_comments, total_awards_received) AS state
        FROM lake_submissions
    )
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY retrieved_utc)::INT AS version_number
    FROM changes
)
SELECT
    id, version_number, title, author, num_comments, total_awards_received,
    min(retrieved_utc) AS valid_from_utc,
    lead(min(retrieved_utc)) OVER (PARTITION BY id ORDER BY version_number) AS valid_to_utc,
    count(*) AS captures
FROM numbered GROUP BY id, version_number, title, author, num_comments, total_awards_received
