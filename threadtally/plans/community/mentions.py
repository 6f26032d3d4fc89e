"""Reports on term engagement and cashtag mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from threadtally.functions.dates import utc_date
from threadtally.functions.posts import count_or_zero, known_count
from threadtally.functions.text import cashtags
from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import exclude_bot_posts
from threadtally.operators.term_counts import explode_terms
from threadtally.sources.inputs import Inputs


def term_engagement(
    spark: SparkSession, data_dir: str, min_posts: int = 3
) -> DataFrame:
    """Aggregate submissions' comment and award counts by subreddit and title term."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.lexicon()
        .with_terms(exclude_bot_posts(inputs.posts(SUBMISSION)), "title")
        .withColumn("word", explode(array_distinct("terms")))
        .groupBy("subreddit", "word")
        .agg(
            count("*").alias("posts"),
            avg(known_count("num_comments")).alias("mean_comments"),
            F.max(known_count("num_comments")).alias("max_comments"),
            F.sum(count_or_zero("total_awards_received")).alias("awards"),
        )
        .filter(col("posts") >= min_posts)
    )


def cashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of ``$`` ticker symbols, which the word counts treat as plain words."""
    posts = exclude_bot_posts(Inputs(spark, data_dir).all_posts())
    keep_columns = [
        "subreddit",
        "post_mode",
        utc_date("created_utc").alias("post_date"),
    ]
    once_per_post = col("once")
    mode = col("post_mode")
    candidates = posts.filter(col("post_text").contains("$"))
    return (
        explode_terms(candidates, cashtags("post_text"), keep_columns, "symbol")
        .groupBy("subreddit", "post_date", "symbol")
        .agg(
            count("*").alias("mentions"),
            count_if(once_per_post & (mode == SUBMISSION.name)).alias("submissions"),
            count_if(once_per_post & (mode == COMMENT.name)).alias("comment_posts"),
        )
    )
