"""Daily and weekly views of the stored term counts, used by the trend reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadtally.functions.dates import floor_to_sunday
from threadtally.operators.captures import WEEKLY_KEYS
from threadtally.sources.inputs import Inputs

TERM_KEYS = ("subreddit", "word")


def day_counts(inputs: Inputs) -> DataFrame:
    """Deduplicate counts, keeping the largest positive ``wordcount`` per subreddit, word and day.

    A window partitioned by term then has at most one row per calendar day.
    """
    return (
        inputs.table("stored_wordcounts")
        .filter(col("wordcount") > 0)
        .groupBy(*TERM_KEYS, "submission_date")
        .agg(F.max("wordcount").alias("wordcount"))
    )


def week_over_week(inputs: Inputs) -> DataFrame:
    """Return each term's ``week_count`` and ``previous_count`` for weeks where either is positive.

    Each day is emitted for its own week and the next, so one aggregation replaces a full outer join.
    """
    stack_expr = "stack(2, week, wordcount, 0L, date_add(week, 7), 0L, wordcount)"
    return (
        day_counts(inputs)
        .withColumn("week", floor_to_sunday("submission_date"))
        .selectExpr(*TERM_KEYS, f"{stack_expr} AS (week_start, now, before)")
        .groupBy(*WEEKLY_KEYS, "word")
        .agg(F.sum("now").alias("week_count"), F.sum("before").alias("previous_count"))
    )
