"""Distinct counts from HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from threadtally.functions.dates import floor_to_sunday, utc_date
from threadtally.functions.posts import is_person
from threadtally.intervals import Interval
from threadtally.modes import COMMENT
from threadtally.operators.captures import (
    WEEKLY_KEYS,
    union_modes,
    with_week,
    exclude_bot_posts,
)
from threadtally.operators.parallel import ensure_parallelism
from threadtally.operators.reuse import materialize
from threadtally.sources.inputs import Inputs
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def build_author_sketches(warehouse: Warehouse) -> Table:
    """Return the table that stores one author sketch per subreddit and day."""
    schema = "subreddit STRING, post_date DATE, sketch BINARY, week_start DATE"
    return warehouse.table("author_sketches", schema, ["week_start"], ["subreddit"])


def estimate_distinct_authors(warehouse: Warehouse, interval: Interval) -> DataFrame:
    """Estimate each subreddit's distinct authors in ``interval`` using only the stored sketches."""
    days = interval.days()
    return (
        build_author_sketches(warehouse)
        .read()
        .filter(col("post_date").between(days[0], days[-1]))
        .groupBy("subreddit")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("people"))
    )


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each subreddit's distinct authors per day, per week and over all time.

    Posts are scanned once to build and store daily sketches, which are then merged for each grain.
    """
    daily_sketches = materialize(
        union_modes(Inputs(spark, data_dir).captures)
        .filter(is_person())
        .groupBy("subreddit", utc_date("created_utc").alias("post_date"))
        .agg(hll_sketch_agg("author", SKETCH_BITS).alias("sketch"))
        .withColumn("week_start", floor_to_sunday("post_date"))
    )
    table = build_author_sketches(warehouse or Warehouse.scratch(spark))
    table.replace(daily_sketches.drop("sketch"), daily_sketches, repeatable=True)

    grains = (
        "stack(3, 'day', post_date, 'week', week_start, 'all', NULL) AS (grain, period)"
    )
    return (
        table.read()
        .selectExpr("*", grains)
        .groupBy("subreddit", "grain", "period")
        .agg(
            coalesce("period", F.min("post_date")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
        .drop("period")
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct term counts for each subreddit's comments."""
    inputs = Inputs(spark, data_dir)
    comments = with_week(
        exclude_bot_posts(ensure_parallelism(inputs.captures(COMMENT)))
    )
    weekly_sketches = (
        inputs.lexicon()
        .with_terms(comments, "body")
        .select(*WEEKLY_KEYS, explode_outer("terms").alias("term"))
        .filter("term IS NOT NULL")
        .groupBy(*WEEKLY_KEYS)
        .agg(hll_sketch_agg(xxhash64("term"), SKETCH_BITS).alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("subreddit").orderBy("week_start")
    )
    return weekly_sketches.select(
        *WEEKLY_KEYS,
        hll_sketch_estimate("sketch").alias("week_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("terms_so_far"),
    )
