"""Lake checks for invalid rows, late-arriving data and collection gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    size,
)

from threadtally.functions.dates import HOUR, WEEK, in_week, midnight_utc, utc_date
from threadtally.functions.posts import known_count
from threadtally.functions.text import text_or_empty
from threadtally.modes import PostMode
from threadtally.operators.captures import WEEKLY_KEYS, union_modes, with_week
from threadtally.operators.medians import build_median_histogram
from threadtally.operators.ranking import first_per_group
from threadtally.operators.sessions import find_inactivity_gaps
from threadtally.sources.inputs import Inputs


def lake_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows failing each check per weekly lake file. ``passed`` is true if none fail."""
    inputs = Inputs(spark, data_dir)
    return union_modes(lambda mode: _check_files(inputs.captures(mode), mode))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion lag between post creation and first capture.

    A week is flagged ``needs_rerun`` if any of its posts was first captured after the week ended,
    too late for an on-time run. ``median_lag`` is the lower median, in seconds.
    """
    inputs = Inputs(spark, data_dir)
    keys = ["post_mode", *WEEKLY_KEYS]
    first_captures = union_modes(
        lambda m: first_per_group(inputs.captures(m), ["id"], ["retrieved_utc"])
    )
    is_late = col("retrieved_utc") >= midnight_utc("week_start") + WEEK
    lags = with_week(first_captures).withColumn(
        "lag", col("retrieved_utc") - col("created_utc")
    )
    histogram = build_median_histogram(
        lags, keys, "lag", count_if(is_late).alias("late")
    )
    return histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("posts"),
        F.sum("late").alias("late_posts"),
        F.max("lower_middle").alias("median_lag"),
        F.max("lag").alias("max_lag"),
        (F.sum("late") > 0).alias("needs_rerun"),
    )


def collection_gaps(
    spark: SparkSession, data_dir: str, gap_seconds: int = 6 * HOUR
) -> DataFrame:
    """Find inactivity gaps longer than ``gap_seconds`` per subreddit, which suggest outages."""
    captures = union_modes(Inputs(spark, data_dir).captures)
    start = col("gap_start_utc")
    end = col("gap_end_utc")
    days_between = greatest(datediff(utc_date(end), utc_date(start)) - 1, lit(0))
    return find_inactivity_gaps(
        captures, ["post_mode", "subreddit"], gap_seconds
    ).withColumns(
        {"gap_seconds": end - start, "empty_days": days_between.cast("bigint")}
    )


def _check_files(captures: DataFrame, mode: PostMode) -> DataFrame:
    valid_counters = array_compact(array(*map(known_count, mode.counters)))
    failures = {
        "surplus_rows": F.count("*") - count_distinct("id"),
        "missing_text": count_if(text_or_empty(mode.text_column) == ""),
        "missing_author": count_if(text_or_empty("author") == ""),
        "bad_counters": count_if(size(valid_counters) < len(mode.counters)),
        "outside_week": count_if(~in_week("created_utc", "file_week")),
        "captured_early": count_if(col("retrieved_utc") < col("created_utc")),
    }
    file_stats = captures.groupBy("subreddit", "file_week").agg(
        F.count("*").alias("row_count"),
        *[count.alias(name) for name, count in failures.items()],
    )
    return file_stats.withColumn("passed", greatest(*failures) == 0)
