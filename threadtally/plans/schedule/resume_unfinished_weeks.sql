WITH @lake_posts,
last_attempts AS (
    SELECT * FROM schedule_runs WHERE post_mode = 'submission'
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY week_start)
),
unfinished AS (
    SELECT DATE '2022-03-06' + 7 * n::INT AS week_start FROM range(8) AS weeks (n)
    EXCEPT
    SELECT week_start FROM last_attempts WHERE run_state = 'success'
)
SELECT
    subreddit, id, title, author, num_comments, total_awards_received, submission_date,
    false AS redone
FROM stored_facts
WHERE submission_date - dayofweek(submission_date)::INT NOT IN (SELECT * FROM unfinished)
UNION ALL
SELECT subreddit, id, title, author, num_comments, total_awards_received, post_date, true
FROM submissions JOIN unfinished USING (week_start)
