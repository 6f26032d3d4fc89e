"""Author leaderboards and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, desc

from threadtally.functions.dates import utc_date
from threadtally.functions.posts import count_or_zero, is_person
from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, with_week
from threadtally.operators.ranking import top_per_group
from threadtally.operators.reuse import materialize
from threadtally.sources.inputs import Inputs


def author_leaderboard(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Rank each subreddit's most active authors by combined submission and comment count."""
    author_stats = (
        Inputs(spark, data_dir)
        .all_posts()
        .filter(is_person())
        .groupBy("subreddit", "author")
        .agg(
            count_if(col("post_mode") == SUBMISSION.name).alias("submissions"),
            count_if(col("post_mode") == COMMENT.name).alias("comment_posts"),
            F.sum(count_or_zero("total_awards_received")).alias("awards"),
            count_distinct(utc_date("created_utc")).alias("active_days"),
            count("*").alias("posts"),
        )
    )
    author_stats = materialize(author_stats)
    totals = author_stats.groupBy("subreddit").agg(F.sum("posts").alias("total"))
    sort_keys = [desc("posts"), desc("awards"), "author"]
    top_authors = top_per_group(
        author_stats, ["subreddit"], sort_keys, size, "author_rank"
    )
    measures = [
        "submissions",
        "comment_posts",
        "awards",
        "active_days",
        "posts / total AS share",
    ]
    return top_authors.join(totals, "subreddit").selectExpr(
        "subreddit", "author_rank", "author", *measures
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each subreddit's weekly cohorts of new authors."""
    posts = with_week(Inputs(spark, data_dir).all_posts().filter(is_person()))
    first_week = F.min("week_start").over(Window.partitionBy("author", "subreddit"))
    weeks_later = (
        (datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    # Every author is active in their first week, so a cohort's maximum count is its size.
    cohort_size = F.max("active_people").over(
        Window.partitionBy("subreddit", "cohort_week")
    )
    return (
        posts.select("author", *WEEKLY_KEYS)
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("subreddit", "cohort_week", weeks_later)
        .agg(count("*").alias("active_people"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_people") / col("cohort_size"))
    )
