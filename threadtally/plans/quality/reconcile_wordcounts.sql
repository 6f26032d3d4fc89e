WITH @title_counts,
kept AS (
    SELECT
        subreddit, submission_date AS post_date, word,
        if(count(*) = 1, max(wordcount), -1) AS kept_count
    FROM stored_wordcounts w
    WHERE EXISTS (
        SELECT * FROM submissions s
        WHERE s.subreddit = w.subreddit AND submission_date BETWEEN week_start AND week_start + 6
    )
    GROUP BY ALL
)
SELECT
    subreddit, post_date AS submission_date,
    count(*) FILTER (wordcount = kept_count) AS right_terms,
    count(*) FILTER (wordcount != kept_count) AS wrong_terms,
    count(*) - count(kept_count) AS missing_terms,
    count(*) - count(wordcount) AS extra_terms
FROM daily_counts FULL JOIN kept USING (subreddit, post_date, word)
GROUP BY ALL
