WITH @lake_posts,
ids AS (SELECT id FROM submissions UNION SELECT id FROM stored_facts),
@id_numbers,
marks AS (
    SELECT subreddit, max(id_number) AS mark
    FROM stored_facts JOIN id_numbers USING (id) GROUP BY ALL
)
SELECT subreddit, id, title, author, num_comments, total_awards_received, submission_date
FROM stored_facts
UNION ALL
SELECT subreddit, id, title, author, num_comments, total_awards_received, post_date
FROM submissions JOIN id_numbers USING (id) LEFT JOIN marks USING (subreddit)
WHERE id_number > coalesce(mark, 0)
