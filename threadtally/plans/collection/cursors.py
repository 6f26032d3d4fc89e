"""Ingestion watermarks and keyset pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from threadtally.functions.posts import id_number, id_sort_keys, id_text, is_post_id
from threadtally.modes import SUBMISSION
from threadtally.operators.captures import union_modes
from threadtally.operators.ranking import top_per_group, with_preceding_aggregates
from threadtally.sources.inputs import Inputs

# Overlap consecutive reads, since more posts may share the last timestamp seen.
CURSOR_OVERLAP_SECONDS = 1


def ingest_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the id and timestamp watermarks and the next cursor per subreddit and mode."""
    posts = (
        union_modes(Inputs(spark, data_dir).captures)
        .filter(is_post_id("id"))
        .groupBy("subreddit", "post_mode", "id")
        .agg(F.max("created_utc").alias("created_utc"))
    )
    return posts.groupBy("subreddit", "post_mode").agg(
        id_text(F.max(id_number("id"))).alias("max_id"),
        F.max(id_number("id")).alias("max_id_number"),
        F.max("created_utc").alias("max_created_utc"),
        (F.max("created_utc") - CURSOR_OVERLAP_SECONDS).alias("next_after_utc"),
        count("*").alias("posts"),
    )


def keyset_page(
    spark: SparkSession,
    data_dir: str,
    cursor: int = 1_646_524_800,
    page_size: int = 1_000,
) -> DataFrame:
    """Return each subreddit's next page: its earliest submissions after ``cursor``.

    The cursor is in epoch seconds. Pass ``next_cursor`` to fetch the following page.
    """
    candidates = (
        Inputs(spark, data_dir).posts(SUBMISSION).filter(col("created_utc") > cursor)
    )
    sort_keys = ["created_utc", *id_sort_keys()]
    page = top_per_group(
        candidates, ["subreddit"], sort_keys, page_size, "page_position"
    )
    page_end = F.max("created_utc").over(Window.partitionBy("subreddit"))
    next_cursor = (page_end - CURSOR_OVERLAP_SECONDS).alias("next_cursor")
    return page.select(
        "subreddit",
        "page_position",
        "id",
        "created_utc",
        "title",
        "author",
        next_cursor,
    )


def order_by_base36_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all submissions in numeric id order, and flag those with out-of-order timestamps.

    These are exactly the posts lost when paginating by time cursor with an id watermark. Malformed
    ids get a null number, position and flag.
    """
    posts = (
        Inputs(spark, data_dir)
        .posts(SUBMISSION)
        .select("id", "subreddit", "created_utc")
    )
    valid_posts = posts.filter(is_post_id("id")).withColumn(
        "id_number", id_number("id")
    )
    aggs = {"earlier_posts": (F.sum, lit(1)), "latest_utc": (F.max, "created_utc")}
    ordered = with_preceding_aggregates(
        valid_posts, [], ["id_number", "id"], aggs
    ).selectExpr(
        *valid_posts.columns,
        "coalesce(earlier_posts, 0) + 1 AS id_position",
        "coalesce(latest_utc > created_utc, false) AS out_of_order",
    )
    return ordered.unionByName(
        posts.filter(~is_post_id("id")), allowMissingColumns=True
    )
