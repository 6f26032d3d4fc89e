WITH @parsed_lines
SELECT
    line_id, subreddit, post_mode, file_week,
    CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN line_id NOT IN (SELECT line_id FROM newest_lines) THEN 'superseded'
        WHEN post_date NOT BETWEEN file_week AND file_week + 6 THEN 'outside_week'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN reason = 'missing_key' THEN array_to_string(absent, ',') END AS missing_keys
FROM lines
