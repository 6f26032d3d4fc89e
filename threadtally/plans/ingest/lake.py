"""Ingestion, external tables and compaction for the weekly Parquet lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, explode, lit

from threadtally.functions.dates import utc_week
from threadtally.intervals import WeeklyScope
from threadtally.modes import COMMENT, SUBMISSION, PostMode, fields_schema
from threadtally.operators.captures import WEEKLY_KEYS, get_latest_captures, with_week
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.reuse import cached, materialize
from threadtally.sources.inputs import SCHEMAS, Inputs, lake_table_name
from threadtally.sources.json_lines import (
    LINE_QUARANTINE_SCHEMA,
    filter_valid,
    validate_lines,
    get_latest_lines,
    filter_invalid,
)
from threadtally.sources.merges import read_matching_rows
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse


class InvalidLineError(ValueError):
    """Raised when strict ingestion finds a line that would otherwise be quarantined."""


def ingest_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    mode: PostMode,
    weeks: WeeklyScope | None = None,
    strict: bool = False,
) -> Table:
    """Write each post's latest valid line to the mode's lake, partitioned by creation week.

    If ``weeks`` is given, exactly those partitions are overwritten, independently of each other.
    Otherwise each weekly input file overwrites its partition, and posts created in a week with no
    input file are merged with that week's stored posts. Invalid lines are quarantined with their
    rejection reason; with ``strict``, they raise ``InvalidLineError`` before anything is written.
    """
    spark = warehouse.spark
    lake = warehouse.lake(mode)
    quarantine = warehouse.table(
        f"{mode.name}_quarantine", LINE_QUARANTINE_SCHEMA, ["file_week"]
    )
    lines = lines.filter(col("post_mode") == mode.name)
    if weeks:
        lines = lines.filter(
            weeks.contain("file_week") | weeks.span.may_be_written_in("json_text")
        )
    with cached(validate_lines(lines)) as validated:
        posts, invalid = with_week(filter_valid(validated)), filter_invalid(validated)
        if weeks:
            posts = get_latest_lines(
                posts.filter(weeks.contain("week_start")), "week_start"
            )
            invalid = invalid.filter(weeks.contain("file_week"))
            files, partitions = weeks.as_rows(spark, "file_week"), weeks.as_rows(spark)
        else:
            files = validated.select("subreddit", "file_week").distinct()
            file_weeks = files.toDF(*WEEKLY_KEYS)
            post_weeks = posts.select(*WEEKLY_KEYS)
            partitions = file_weeks.unionByName(post_weeks).distinct()
            posts = get_latest_lines(
                _union_stored_posts(posts, lake, mode, post_weeks.subtract(file_weeks))
            )

        if strict and (line := invalid.first()):
            raise InvalidLineError(
                f"Line {line.line_id} of {line.subreddit}: {line.reason}"
            )
        run_concurrently(
            spark,
            lambda: lake.replace(partitions, posts, repeatable=weeks is not None),
            lambda: quarantine.replace(files, invalid, repeatable=True),
        )
    return lake


def ingest_submissions_to_lake(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and deduplicate the landed submissions, and write them as typed weekly Parquet."""
    return _ingest_all(Inputs(spark, data_dir), warehouse, SUBMISSION, strict)


def ingest_comments_to_lake(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and deduplicate the landed comments, and write them as typed weekly Parquet."""
    return _ingest_all(Inputs(spark, data_dir), warehouse, COMMENT, strict)


def external_week_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddit: str = "stocks",
    weeks: Sequence[str] = ("2022-03-06", "2022-03-13"),
) -> DataFrame:
    """Point a subreddit's external table at each of the given weekly lake partitions in turn.

    A partition missing from the lake is first copied from the data directory. After that,
    repointing only updates the catalog. Returns the table's final contents: the last week's
    captures, including duplicates, or no rows if that week has no partition.
    """
    if not weeks:
        raise ValueError("Name at least one week to point the table at")
    warehouse = warehouse or Warehouse.scratch(spark)
    lake = captures_table(warehouse, SUBMISSION)
    captures = Inputs(spark, data_dir).captures(SUBMISSION)
    week_starts = map(date.fromisoformat, weeks)
    lake.seed(captures)
    table_name = f"{subreddit}_submission_week"
    schema = fields_schema(SUBMISSION.fields)
    for week_start in week_starts:
        if not lake.partition_location(week_start, subreddit):
            scope = WeeklyScope([week_start], [subreddit])
            week_captures = captures.filter(scope.contain("file_week"))
            lake.replace(scope.as_rows(spark, "file_week"), week_captures)
        result = warehouse.point(
            table_name, lake.partition_location(week_start, subreddit), schema
        )
    return result


def compact_comment_lake(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact the comment lake to each comment's latest capture, partitioned by creation week.

    Captures from the data directory are compacted together with those already in the lake.
    Returns the lake, with each comment's number of distinct ``captures`` before compaction.
    """
    lake = captures_table(warehouse or Warehouse.scratch(spark), COMMENT)
    lake.recover()
    captures = Inputs(spark, data_dir).captures(COMMENT).unionByName(lake.read())
    recaptured = materialize(
        captures.groupBy("id")
        .agg(count_distinct("retrieved_utc").alias("captures"))
        .filter("captures > 1")
    )
    created_week = utc_week("created_utc")
    affected_weeks = explode(array("file_week", created_week)).alias("file_week")
    lake.replace(
        captures.select("subreddit", affected_weeks).distinct(),
        get_latest_captures(captures).withColumn("file_week", created_week),
    )
    compacted = lake.read().join(recaptured, "id", "left").fillna(1, ["captures"])
    return compacted.select(*captures.columns, "captures")


def captures_table(warehouse: Warehouse, mode: PostMode) -> Table:
    """Return the mode's captures table, with all columns, partitioned by week and subreddit."""
    schema = SCHEMAS[lake_table_name(mode)]
    return warehouse.table(
        f"{mode.name}_captures", schema, ["file_week", "subreddit"], ["id"]
    )


def _union_stored_posts(
    posts: DataFrame, lake: Table, mode: PostMode, weeks: DataFrame
) -> DataFrame:
    """Union ``posts`` with the lake's stored posts for the given weeks.

    Stored posts have a null ``line_id``, so incoming lines take precedence during deduplication.
    """
    stored = read_matching_rows(lake, weeks, WEEKLY_KEYS).withColumn(
        "post_mode", lit(mode.name)
    )
    return posts.unionByName(stored, allowMissingColumns=True)


def _ingest_all(
    inputs: Inputs, warehouse: Warehouse | None, mode: PostMode, strict: bool
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(inputs.spark)
    lake = ingest_lines(inputs.raw("archive_lines"), warehouse, mode, strict=strict)
    return lake.read().select("subreddit", "week_start", *mode.fields)
