SELECT DISTINCT
    s.id AS submission_id, c.id AS comment_id, s.subreddit,
    c.created_utc - s.created_utc AS delay_seconds
FROM lake_submissions s JOIN lake_comments c ON c.link_id = 't3_' || s.id
WHERE c.created_utc - s.created_utc BETWEEN 0 AND 3600
