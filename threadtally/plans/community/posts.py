"""Reports on top posts, repeated titles and thread activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    struct,
    when,
)

from threadtally.functions.posts import (
    SUBMISSION_PREFIX,
    id_sort_keys,
    is_person,
    extract_linked_id,
)
from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, with_week, exclude_bot_posts
from threadtally.operators.ranking import top_per_group
from threadtally.sources.inputs import Inputs


def top_posts_by_week(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """List the most commented submissions per subreddit and week, breaking ties by awards."""
    posts = with_week(exclude_bot_posts(Inputs(spark, data_dir).posts(SUBMISSION)))
    sort_keys = [*map(desc_nulls_last, SUBMISSION.counters), *id_sort_keys()]
    top_posts = top_per_group(posts, WEEKLY_KEYS, sort_keys, size, "post_rank")
    return top_posts.select(*WEEKLY_KEYS, "post_rank", *SUBMISSION.fact_fields)


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the titles that were posted more than once, across all weeks and subreddits."""
    posts = with_week(exclude_bot_posts(Inputs(spark, data_dir).posts(SUBMISSION)))
    first_post = F.min(struct("created_utc", *id_sort_keys(), "subreddit"))
    return (
        posts.filter(col("title") != "")
        .groupBy("title")
        .agg(
            count("*").alias("posts"),
            count_distinct("subreddit").alias("subreddits"),
            count_distinct("week_start").alias("weeks"),
            count_distinct("author").alias("authors"),
            first_post.id.alias("first_id"),
            first_post.subreddit.alias("first_subreddit"),
            first_post.created_utc.alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
        )
        .filter("posts > 1")
    )


def thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each submission's comment count, participant count and time to first and last reply.

    Comments are aggregated per thread before the join, so large pinned threads don't skew it.
    """
    inputs = Inputs(spark, data_dir)
    thread_stats = (
        inputs.posts(COMMENT)
        .groupBy(extract_linked_id("link_id", SUBMISSION_PREFIX).alias("id"))
        .agg(
            count("*").alias("collected_comments"),
            count_if(col("parent_id") == col("link_id")).alias("top_level_comments"),
            count_distinct(when(is_person(), col("author"))).alias("people"),
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
        )
    )
    count_columns = ["collected_comments", "top_level_comments", "people"]
    return (
        inputs.posts(SUBMISSION)
        .join(thread_stats, "id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "id",
            "subreddit",
            "num_comments",
            *count_columns,
            "first_utc - created_utc AS first_reply_seconds",
            "last_utc - created_utc AS last_reply_seconds",
        )
    )
