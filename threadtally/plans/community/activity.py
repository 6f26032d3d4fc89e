"""Reports on posting volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    get,
    grouping_id,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from threadtally.functions.dates import utc_date, utc_hour
from threadtally.functions.posts import count_or_zero, is_bot, is_person, known_count
from threadtally.modes import SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, with_week, exclude_bot_posts
from threadtally.operators.medians import build_median_histogram
from threadtally.sources.inputs import Inputs

_HOURS_PER_WEEK = 7 * 24


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submission metrics per subreddit and day, with weekly, subreddit and grand totals.

    ``people`` is an exact distinct count at every grain; the other measures are additive.
    """
    rollup_keys = [*WEEKLY_KEYS, "submission_date"]
    daily_author_stats = (
        with_week(Inputs(spark, data_dir).posts(SUBMISSION))
        .withColumn("submission_date", utc_date("created_utc"))
        .groupBy(*rollup_keys, when(is_person(), col("author")).alias("person"))
        .agg(
            count("*").alias("posts"),
            count_if(is_bot()).alias("bot_posts"),
            F.sum(count_or_zero("num_comments")).alias("comments"),
            F.sum(count_or_zero("total_awards_received")).alias("awards"),
        )
    )
    grains = lit(["day", "week", "subreddit", "all"])
    totals = daily_author_stats.rollup(*rollup_keys).agg(
        get(grains, bit_count(grouping_id())).alias("grain"),
        F.sum("posts").alias("posts"),
        F.sum("bot_posts").alias("bot_posts"),
        count_distinct("person").alias("people"),
        F.sum("comments").alias("comment_total"),
        F.sum("awards").alias("award_total"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def posting_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subreddit's post volume and median comments for all 168 UTC hours of the week.

    Weekdays run from 1 (Sunday) to 7. ``median_comments`` is exact and ignores unknown counts.
    """
    hour_of_week = (dayofweek(utc_date("created_utc")) - 1) * 24 + utc_hour(
        "created_utc"
    )
    posts = exclude_bot_posts(Inputs(spark, data_dir).posts(SUBMISSION)).select(
        "subreddit",
        hour_of_week.alias("hour"),
        known_count("num_comments").alias("comments"),
    )
    median = F.max("lower_middle") / 2 + F.max("upper_middle") / 2
    subreddit_stats = (
        build_median_histogram(posts, ["subreddit", "hour"], "comments")
        .groupBy("subreddit", "hour")
        .agg(
            struct(F.sum("frequency").alias("posts"), median.alias("median")).alias(
                "cell"
            )
        )
        .groupBy("subreddit")
        .agg(
            map_from_entries(collect_list(struct("hour", "cell"))).alias("cells"),
            F.sum("cell.posts").alias("total"),
        )
    )
    all_hours = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    cell = try_element_at("cells", "hour")
    cell_posts = coalesce(cell.posts, lit(0))
    return subreddit_stats.withColumn("hour", all_hours).select(
        "subreddit",
        (col("hour") / 24 + 1).cast("int").alias("day_of_week"),
        (col("hour") % 24).alias("hour_of_day"),
        cell_posts.alias("posts"),
        (cell_posts / col("total")).alias("share"),
        cell.median.alias("median_comments"),
    )
