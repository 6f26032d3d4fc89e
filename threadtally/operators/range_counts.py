"""Count posts in many overlapping time ranges without joining posts to ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    explode,
    lit,
    sequence,
    shiftright,
)

from threadtally.operators.ranking import with_preceding_aggregates
from threadtally.operators.reuse import materialize

# 2**20 seconds is about twelve days, so a weekly range overlaps one or two buckets.
_BUCKET_BITS = 20


def count_distinct_ids_in_ranges(
    posts: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``ids``, the number of distinct post ids with matching keys created in each range.

    Ranges must be distinct, non-empty, half-open intervals ``[start_utc, end_utc)``. A range's
    count is the cumulative post count at its end minus that at its start. Ids captured with
    multiple creation times are deduplicated by subtracting one for each pair of consecutive
    timestamps that falls within the range.
    """
    timestamp_counts = materialize(
        _distinct_creation_times(posts, ["id", *keys])
        .groupBy(*keys, "created_utc", "previous_utc")
        .agg(count("*").alias("posts"))
    )
    deltas = _cumulative_counts_at_bounds(timestamp_counts, ranges, keys).unionByName(
        _duplicate_corrections(timestamp_counts, ranges, keys)
    )
    return deltas.groupBy(*keys, "start_utc", "end_utc").agg(
        F.sum("change").alias("ids")
    )


def _distinct_creation_times(posts: DataFrame, post_key: list[str]) -> DataFrame:
    """Return each post's distinct creation times, with ``previous_utc`` if it has several (rare)."""
    min_max_exprs = F.min("created_utc").alias("created_utc"), F.max(
        "created_utc"
    ).alias("last_utc")
    time_bounds = materialize(posts.groupBy(post_key).agg(*min_max_exprs))
    consistent = time_bounds.filter("created_utc = last_utc")
    conflicting = time_bounds.filter("created_utc < last_utc")
    if conflicting.isEmpty():
        return consistent.withColumn("previous_utc", lit(None).cast("bigint"))
    timestamps = (
        posts.join(conflicting, post_key, "left_semi")
        .select(*post_key, "created_utc")
        .distinct()
    )
    aggregations = {"previous_utc": (F.max, "created_utc")}
    with_previous = with_preceding_aggregates(
        timestamps, post_key, ["created_utc"], aggregations
    )
    return consistent.unionByName(with_previous, allowMissingColumns=True)


def _cumulative_counts_at_bounds(
    timestamp_counts: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bounds = ranges.selectExpr(
        "*", "stack(2, start_utc, -1, end_utc, 1) AS (created_utc, sign)"
    )
    timeline = timestamp_counts.unionByName(bounds, allowMissingColumns=True)
    order_by = ["created_utc", asc_nulls_first("posts")]
    cumulative = with_preceding_aggregates(
        timeline, keys, order_by, {"before": (F.sum, "posts")}
    )
    return cumulative.filter("sign IS NOT NULL").selectExpr(
        *ranges.columns, "sign * coalesce(before, 0) AS change"
    )


def _duplicate_corrections(
    timestamp_counts: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    duplicates = timestamp_counts.filter("previous_utc IS NOT NULL")
    duplicates = duplicates.withColumn(
        "bucket", shiftright("previous_utc", _BUCKET_BITS)
    )
    start_bucket = shiftright("start_utc", _BUCKET_BITS)
    end_bucket = shiftright("end_utc", _BUCKET_BITS)
    return (
        ranges.withColumn("bucket", explode(sequence(start_bucket, end_bucket)))
        .join(duplicates, [*keys, "bucket"])
        .filter("start_utc <= previous_utc AND created_utc < end_utc")
        .selectExpr(*ranges.columns, "-posts AS change")
    )
