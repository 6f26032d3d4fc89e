"""Audit the pagination of API pulls and find intervals to refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from threadtally.functions.json_values import get_integer_field, get_string_field
from threadtally.functions.posts import id_number, is_post_id
from threadtally.operators.ranking import first_per_group, with_preceding_aggregates
from threadtally.operators.reuse import materialize
from threadtally.plans.collection.cursors import CURSOR_OVERLAP_SECONDS
from threadtally.sources.api_pages import extract_page_ids, with_bounds
from threadtally.sources.inputs import Inputs


def new_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the posts whose id exceeds every id on their pull's earlier pages.

    That highest earlier id is the page's watermark, ``mark``. The filter deduplicates overlapping
    pages, but also drops any lower id that first appears on a later page.
    """
    return _find_first_occurrences(Inputs(spark, data_dir)).filter("id_number > mark")


def posts_lost_to_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that an id watermark drops even though they are new to their pull."""
    return _find_first_occurrences(Inputs(spark, data_dir)).filter("id_number <= mark")


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's failed requests, page overlap and completion status.

    A pull is ``finished`` when its last request succeeded without advancing the id watermark.
    """
    inputs = Inputs(spark, data_dir)
    pages = materialize(extract_page_ids(inputs.raw("api_pages")))
    post_counts = (
        pages.select("pull_id", explode("ids").alias("id"))
        .groupBy("pull_id")
        .agg(
            count("*").alias("posts_received"),
            count_distinct("id").alias("distinct_posts"),
        )
    )
    count_columns = ["requests", "failed_requests", "posts_received", "distinct_posts"]
    return (
        inputs.table("api_pulls")
        .join(_summarize_pulls(pages), "pull_id", "left")
        .join(post_counts, "pull_id", "left")
        .select("pull_id", "subreddit", "post_mode", *count_columns, "finished")
        .fillna(0, count_columns)
        .fillna(False, ["finished"])
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals that no pull has finished, each with the cursor to resume from.

    The cursor is just before the latest post fetched from the interval, or just before the
    interval's start if there is none. Unparseable or empty intervals can't be fetched and are
    excluded.
    """
    inputs = Inputs(spark, data_dir)
    posts = F.filter(
        "elements", lambda element: is_post_id(get_string_field(element, "id"))
    )
    times = transform(posts, lambda post: get_integer_field(post, "created_utc")).alias(
        "times"
    )
    pages = materialize(extract_page_ids(inputs.raw("api_pages"), times))
    pulls = with_bounds(inputs.table("api_pulls")).filter("end_utc > start_utc")
    watermarks = (
        pages.select("pull_id", explode("times").alias("created_utc"))
        .join(pulls, "pull_id")
        .filter("created_utc >= start_utc AND created_utc < end_utc")
        .groupBy("pull_id")
        .agg(F.max("created_utc").alias("reached_utc"))
    )
    cursor = coalesce(F.max("reached_utc"), "start_utc") - CURSOR_OVERLAP_SECONDS
    return (
        pulls.join(_summarize_pulls(pages), "pull_id", "left")
        .join(watermarks, "pull_id", "left")
        .groupBy("subreddit", "post_mode", "start_utc", "end_utc")
        .agg(
            count("*").alias("pulls"),
            cursor.alias("next_after_utc"),
            count_if("finished").alias("finished"),
        )
        .filter("finished = 0")
        .drop("finished")
    )


def _find_first_occurrences(inputs: Inputs) -> DataFrame:
    """Return each post's first occurrence in each pull, with that page's watermark as ``mark``."""
    pages = materialize(extract_page_ids(inputs.raw("api_pages")))
    occurrences = (
        with_preceding_aggregates(
            pages, ["pull_id"], ["request_id"], {"mark": (F.max, "highest")}
        )
        .fillna(0, ["mark"])
        .select(
            "pull_id", "request_id", "mark", posexplode("ids").alias("position", "id")
        )
        .withColumn("id_number", id_number("id"))
    )
    first_seen = first_per_group(
        occurrences, ["id_number", "pull_id"], ["request_id", "position"]
    )
    return first_seen.select("pull_id", "id_number", "id", "request_id", "mark")


def _summarize_pulls(pages: DataFrame) -> DataFrame:
    """Compute request counts and completion status per pull.

    The last page advances the watermark only if it is the first to contain the pull's highest id.
    """
    is_failed = col("ids").isNull()
    max_id_order = when(col("highest") > 0, struct(-col("highest"), "request_id"))
    last_has_new_max = F.max("request_id").eqNullSafe(
        min_by("request_id", max_id_order)
    )
    return pages.groupBy("pull_id").agg(
        count("*").alias("requests"),
        count_if(is_failed).alias("failed_requests"),
        (~max_by(is_failed, "request_id") & ~last_has_new_max).alias("finished"),
    )
