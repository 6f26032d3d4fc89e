"""Daily time series, burst detection and lifecycle statistics per term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from threadtally.operators.summaries import join_summary
from threadtally.plans.trends.counts import TERM_KEYS, day_counts
from threadtally.sources.inputs import Inputs


def term_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily series per term, with a 7-day moving average and running total."""
    day = col("submission_date")
    fill_end = coalesce(date_sub(lead(day).over(_daily_term_window()), 1), day)
    filled = (
        day_counts(Inputs(spark, data_dir))
        .withColumn("last_covered", fill_end)
        .select(
            "*", explode(sequence(lit(0), datediff("last_covered", day))).alias("n")
        )
        .select(
            *TERM_KEYS,
            date_add(day, "n").alias("submission_date"),
            when(col("n") == 0, col("wordcount")).otherwise(0).alias("wordcount"),
        )
    )
    return filled.withColumns(
        {
            "average_7d": F.sum("wordcount").over(
                _daily_term_window().rowsBetween(-6, 0)
            )
            / 7,
            "running_total": F.sum("wordcount").over(_daily_term_window()),
        }
    )


def term_bursts(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 14,
    min_count: int = 5,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect days on which a term's count spikes, by z-score against a trailing baseline window.

    Days without the term count as 0, so a new term can burst on its first day. A subreddit is
    evaluated only once it has a full baseline window. The standard deviation is floored at 1, since
    a constant baseline would otherwise flag any increase.
    """
    inputs = Inputs(spark, data_dir)
    first_days = (
        inputs.table("stored_wordcounts")
        .filter(col("wordcount") > 0)
        .groupBy("subreddit")
        .agg(F.min("submission_date").alias("first_day"))
    )
    baseline_window = _daily_term_window().rangeBetween(-baseline_days, -1)
    count = col("wordcount").cast("double")
    total = coalesce(F.sum(count).over(baseline_window), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    variance = (baseline_days * sum_of_squares - total * total) / baseline_days**2
    bursts = (
        day_counts(inputs)
        .withColumns(
            {
                "baseline_mean": total / baseline_days,
                "spread": sqrt(greatest(variance, lit(1))),
            }
        )
        .withColumn("z_score", (count - col("baseline_mean")) / col("spread"))
        .filter((count >= min_count) & (F.round("z_score", 6) >= min_z_score))
    )
    return (
        join_summary(bursts, first_days, ["subreddit"])
        .filter(datediff("submission_date", "first_day") >= baseline_days)
        .drop("first_day")
    )


def term_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each term's first, peak and last dates and longest streak of consecutive days."""
    day = col("submission_date")
    is_consecutive = datediff(day, lag(day).over(_daily_term_window())).eqNullSafe(1)
    return (
        day_counts(Inputs(spark, data_dir))
        .withColumn("opens_streak", when(~is_consecutive, day))
        .withColumn(
            "streak",
            datediff(day, F.max("opens_streak").over(_daily_term_window())) + 1,
        )
        .groupBy(*TERM_KEYS)
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").alias("active_days"),
            F.sum("wordcount").alias("total"),
            min_by(day, struct(-col("wordcount"), day)).alias("peak_date"),
            F.max("wordcount").alias("peak_count"),
            F.max("streak").cast("bigint").alias("longest_streak"),
        )
    )


def _daily_term_window() -> WindowSpec:
    return Window.partitionBy(*TERM_KEYS).orderBy(unix_date("submission_date"))
