WITH @title_counts
SELECT
    subreddit, post_date AS submission_date, count(*) AS titles,
    sum(len(terms))::BIGINT AS term_count, list_sort(flatten(list(terms))) AS terms
FROM worded GROUP BY subreddit, post_date
