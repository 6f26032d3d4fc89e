"""Streaming counts of distinct events per hour or session.

Each micro-batch appends its new events to an event log, and the affected periods are recomputed
from that log. Both steps are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from threadtally.functions.dates import HOUR, floor_seconds, utc_date
from threadtally.functions.posts import is_person
from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import union_modes
from threadtally.operators.reuse import materialize
from threadtally.operators.sessions import sessionize
from threadtally.sources.inputs import Inputs, lake_table_name
from threadtally.sources.merges import append_new, read_matching_rows
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse
from threadtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

SESSION_GAP_SECONDS = 1_800

_POST_EVENTS_SCHEMA = (
    "id STRING, post_mode STRING, subreddit STRING, created_utc BIGINT, hour_start_utc BIGINT,"
    " day DATE"
)
_HOURS_SCHEMA = (
    "subreddit STRING, hour_start_utc BIGINT, submissions BIGINT, comment_posts BIGINT,"
    " last_created_utc BIGINT, day DATE"
)
_AUTHOR_EVENTS_SCHEMA = "author STRING, id STRING, created_utc BIGINT, day DATE"
_SESSIONS_SCHEMA = (
    "author STRING, session_start_utc BIGINT, session_end_utc BIGINT, comment_posts BIGINT,"
    " last_day DATE"
)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count submissions and comments per subreddit and UTC hour, deduplicating recaptures."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    event_log = warehouse.table("post_events", _POST_EVENTS_SCHEMA, ["day"])
    hourly_table = warehouse.table("hourly_activity", _HOURS_SCHEMA, ["day"])
    group_keys = ["subreddit", "hour_start_utc", "day"]

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new(event_log, batch_df.distinct(), batch_df.columns)
        affected_hours_df = batch_df.select(*group_keys).distinct()
        counts_df = (
            read_matching_rows(event_log, affected_hours_df, group_keys)
            .groupBy(*group_keys)
            .agg(
                count_if(col("post_mode") == SUBMISSION.name).alias("submissions"),
                count_if(col("post_mode") == COMMENT.name).alias("comment_posts"),
                F.max("created_utc").alias("last_created_utc"),
            )
        )
        hourly_table.replace(affected_hours_df, counts_df)

    captures_df = union_modes(
        lambda mode: read_stream(inputs, lake_table_name(mode), pace)
    )
    events_df = _with_day(captures_df).withColumn(
        "hour_start_utc", floor_seconds("created_utc", HOUR)
    )
    run_stream(
        events_df.select(event_log.schema.names),
        merge_batch,
        warehouse,
        "hourly_activity",
        pace,
    )
    return hourly_table.read().drop("day")


def stream_author_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each human author's comments using a 30-minute inactivity gap.

    A late-arriving comment may extend an existing session or merge two sessions.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    event_log = warehouse.table("author_events", _AUTHOR_EVENTS_SCHEMA, ["day"])
    sessions_table = warehouse.table(
        "author_sessions", _SESSIONS_SCHEMA, ["last_day"], ["author"]
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new(event_log, batch_df.distinct(), batch_df.columns)
        stale_df, time_ranges_df = _find_affected_sessions(sessions_table, batch_df)
        first_day, last_day = time_ranges_df.agg(
            utc_date(F.min("first")), utc_date(F.max("last"))
        ).first()
        events_df = (
            event_log.read()
            .filter(col("day").between(lit(first_day), lit(last_day)))
            .join(time_ranges_df, "author")
            .filter("created_utc BETWEEN first AND last")
        )
        sessions_df = materialize(
            sessionize(events_df, ["author"], SESSION_GAP_SECONDS)
            .withColumnRenamed("events", "comment_posts")
            .withColumn("last_day", utc_date("session_end_utc"))
        )
        merge_keys = ["author", "session_start_utc", "last_day"]
        sessions_table.replace(
            stale_df.select(merge_keys).unionByName(sessions_df.select(merge_keys)),
            sessions_df,
        )

    comments_df = read_stream(Inputs(spark, data_dir), "lake_comments", pace)
    events_df = _with_day(comments_df.filter(is_person())).select(
        event_log.schema.names
    )
    run_stream(events_df, merge_batch, warehouse, "author_sessions", pace)
    return sessions_table.read().drop("last_day")


def _with_day(posts_df: DataFrame) -> DataFrame:
    return posts_df.withColumn("day", utc_date("created_utc"))


def _find_affected_sessions(
    sessions_table: Table, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions that the batch may affect and each author's time range to recompute."""
    sessions_table.recover()
    range_aggs = F.min("created_utc").alias("first"), F.max("created_utc").alias("last")
    batch_ranges_df = materialize(batch_df.groupBy("author").agg(*range_aggs))
    (earliest_day,) = batch_df.agg(
        utc_date(F.min("created_utc") - SESSION_GAP_SECONDS)
    ).first()
    stale_df = (
        sessions_table.read()
        .filter(col("last_day") >= lit(earliest_day))
        .join(batch_ranges_df, "author")
        .filter(col("session_end_utc") >= col("first") - SESSION_GAP_SECONDS)
        .filter(col("session_start_utc") <= col("last") + SESSION_GAP_SECONDS)
    )
    time_ranges_df = (
        stale_df.selectExpr(
            "author", "session_start_utc AS first", "session_end_utc AS last"
        )
        .unionByName(batch_ranges_df)
        .groupBy("author")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return stale_df, materialize(time_ranges_df)
