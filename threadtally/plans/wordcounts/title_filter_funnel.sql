WITH @title_counts,
all_posts AS (
    SELECT
        subreddit, week_start, sum(id_rows)::BIGINT AS lake_rows, count(*) AS posts,
        count(*) FILTER (NOT is_bot) AS without_bots
    FROM submissions
    JOIN (SELECT id, count(*) AS id_rows FROM lake_submissions GROUP BY id) USING (id)
    GROUP BY ALL
)
SELECT
    subreddit, week_start, lake_rows, posts, without_bots,
    count(words) AS distinct_titles,
    count(*) FILTER (len(words) > 0) AS titles_with_words,
    coalesce(sum(len(words)), 0)::BIGINT AS word_occurrences
FROM all_posts LEFT JOIN worded USING (subreddit, week_start)
GROUP BY ALL
