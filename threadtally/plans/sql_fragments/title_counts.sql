@lake_posts,
source_posts AS (SELECT * FROM submissions),
@weekly_counts
