"""Join the comment stream to the submission stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from threadtally.functions.dates import HOUR, floor_seconds, utc_date
from threadtally.functions.posts import SUBMISSION_PREFIX, extract_linked_id
from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import union_modes
from threadtally.operators.reuse import materialize
from threadtally.sources.inputs import Inputs, lake_table_name
from threadtally.sources.merges import append_new, read_merge_candidates
from threadtally.sources.warehouse import Warehouse
from threadtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

EARLY_SECONDS = HOUR

_EVENTS_SCHEMA = (
    "submission_id STRING, post_mode STRING, id STRING, subreddit STRING, created_utc BIGINT,"
    " day DATE"
)
_MATCH_COLUMNS = ("submission_id", "comment_id", "subreddit", "delay_seconds")
_MATCHES_SCHEMA = (
    "submission_id STRING, comment_id STRING, subreddit STRING, delay_seconds BIGINT,"
    " submission_date DATE"
)


def stream_early_comments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join each submission to the comments posted in its first hour, regardless of arrival order.

    Both sides are buffered in one event log partitioned by day. Each micro-batch is joined to the
    partitions within an hour of its events, and each match is written once.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    event_log = warehouse.table("thread_events", _EVENTS_SCHEMA, ["day"], ["post_mode"])
    matches_table = warehouse.table(
        "early_comments", _MATCHES_SCHEMA, ["submission_date"], _MATCH_COLUMNS[:1]
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new(event_log, batch_df.distinct(), batch_df.columns)
        event_time = col("created_utc")
        candidate_days = array(
            utc_date(event_time - EARLY_SECONDS), utc_date(event_time + EARLY_SECONDS)
        )
        candidates_df = read_merge_candidates(
            event_log, batch_df.select(explode(candidate_days).alias("day")), ["day"]
        )
        matches_df = _join_early_comments(batch_df, candidates_df).unionByName(
            _join_early_comments(candidates_df, batch_df)
        )
        deduplicated_df = matches_df.groupBy(*_MATCH_COLUMNS).agg(
            F.min("day").alias("submission_date")
        )
        append_new(matches_table, materialize(deduplicated_df), _MATCH_COLUMNS)

    captures_df = union_modes(
        lambda mode: read_stream(inputs, lake_table_name(mode), pace)
    )
    submission_id = when(col("post_mode") == SUBMISSION.name, col("id"))
    events_df = captures_df.withColumns(
        {
            "submission_id": submission_id.otherwise(
                extract_linked_id("link_id", SUBMISSION_PREFIX)
            ),
            "day": utc_date("created_utc"),
        }
    )
    events_df = events_df.filter("submission_id IS NOT NULL").select(
        event_log.schema.names
    )
    run_stream(events_df, merge_batch, warehouse, "early_comments", pace)
    return matches_table.read().select(*_MATCH_COLUMNS)


def _join_early_comments(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the submissions in ``left_df`` to their first-hour comments in ``right_df``.

    The join key includes an hour bucket to reduce skew from long-running threads.
    """
    hour_bucket = floor_seconds("created_utc", EARLY_SECONDS)
    submissions_df = left_df.filter(col("post_mode") == SUBMISSION.name)
    comments_df = right_df.filter(col("post_mode") == COMMENT.name).select(
        "submission_id",
        hour_bucket.alias("hour"),
        col("id").alias("comment_id"),
        col("created_utc").alias("comment_utc"),
    )
    return (
        submissions_df.withColumn(
            "hour", explode(array(hour_bucket, hour_bucket + EARLY_SECONDS))
        )
        .join(comments_df, ["submission_id", "hour"])
        .withColumn("delay_seconds", col("comment_utc") - col("created_utc"))
        .filter(col("delay_seconds").between(0, EARLY_SECONDS))
    )
