WITH @parsed_lines
SELECT id, created_utc, line_id, json_text
FROM lines
WHERE subreddit = 'stocks' AND post_mode = 'submission' AND id IS NOT NULL
    AND created_utc >= epoch(DATE '2022-03-13') AND created_utc < epoch(DATE '2022-03-20')
QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
