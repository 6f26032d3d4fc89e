"""Archive posts from paginated API pulls and resolve the requested intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, try_parse_json, when

from threadtally.functions.dates import WEEK, midnight_utc, utc_date, utc_week
from threadtally.functions.json_values import (
    to_ascii_json,
    escape_lossy_values,
    get_string_field,
)
from threadtally.operators.captures import union_modes, with_week
from threadtally.operators.range_counts import count_distinct_ids_in_ranges
from threadtally.operators.ranking import first_per_group
from threadtally.operators.reuse import materialize
from threadtally.sources.api_pages import explode_page_posts, with_bounds
from threadtally.sources.inputs import Inputs
from threadtally.sources.json_lines import POST_KEY, json_lines_table
from threadtally.sources.merges import IdIndex
from threadtally.sources.warehouse import Warehouse


def extract_posts_to_archive(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the posts in the API pages and archive them as JSON Lines.

    Failed and truncated pages are skipped, as are posts outside their pull's interval. Pages
    overlap and pulls repeat, so each post is taken from the first request that returned it. All
    fields are preserved, as ASCII JSON with sorted keys. Posts already archived in any weekly
    partition are not written again.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    pulls = with_bounds(inputs.table("api_pulls"))
    pages = inputs.raw("api_pages").withColumn(
        "response_text", escape_lossy_values("response_text")
    )
    received_posts = (
        explode_page_posts(pages)
        .join(pulls, "pull_id")
        .filter("created_utc >= start_utc AND created_utc < end_utc")
    )
    deduplicated = with_week(
        first_per_group(received_posts, POST_KEY, ["request_id", "position"])
    )
    posts = materialize(
        deduplicated.withColumn("json_text", to_ascii_json("object")).select(
            "subreddit",
            "post_mode",
            "id",
            "created_utc",
            "week_start",
            "request_id",
            "json_text",
        )
    )

    partition_columns = ["post_mode STRING", "file_week DATE", "subreddit STRING"]
    archive = json_lines_table(warehouse, "archive", partition_columns)
    index = IdIndex(warehouse, "archive_ids", archive, _with_id(archive.read()))
    lines = posts.withColumnRenamed("week_start", "file_week")
    archived = _with_id(index.near(lines))
    index.record(lines)
    archive.append(lines.join(archived, list(POST_KEY), "left_anti"))
    return posts


def interval_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pull's ISO interval to epoch bounds and days, and count the lake's posts in it.

    The days and count are null for unparseable, empty or reversed intervals.
    """
    inputs = Inputs(spark, data_dir)
    keys = ["subreddit", "post_mode"]
    range_columns = [*keys, "start_utc", "end_utc"]
    pulls = materialize(
        with_bounds(inputs.table("api_pulls")).select("pull_id", *range_columns)
    )
    start, end = col("start_utc"), col("end_utc")
    ranges = pulls.filter(end > start).select(range_columns).distinct()
    range_counts = count_distinct_ids_in_ranges(
        union_modes(inputs.captures), ranges, keys
    )
    is_whole_week = (start == midnight_utc(utc_week(start))) & (end - start == WEEK)
    return pulls.join(range_counts, range_columns, "left").select(
        "pull_id",
        "start_utc",
        "end_utc",
        when(end > start, utc_date(start)).alias("first_day"),
        when(end > start, date_sub(utc_date(end), 1)).alias("last_day"),
        when(end > start, is_whole_week).alias("whole_week"),
        col("ids").alias("lake_posts"),
    )


def _with_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("id", get_string_field(try_parse_json("json_text"), "id"))
