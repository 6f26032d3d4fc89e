"""Post change history and reconciliation between the lake and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from threadtally.modes import SUBMISSION
from threadtally.operators.captures import (
    WEEKLY_KEYS,
    to_fact_rows,
    explode_week_days,
    with_week,
)
from threadtally.operators.portions import repartition_if_large, input_sized_partitions
from threadtally.operators.summaries import join_summary
from threadtally.operators.term_counts import daily_wordcounts
from threadtally.operators.versions import build_version_history
from threadtally.sources.inputs import Inputs

_MUTABLE_FIELDS = ("title", "author", "num_comments", "total_awards_received")


def post_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each submission's SCD Type 2 history: numbered versions with validity intervals."""
    return build_version_history(
        Inputs(spark, data_dir).captures(SUBMISSION), _MUTABLE_FIELDS
    )


def reconcile_lake_and_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the fact table by day to find missing, duplicate and stale rows.

    Both sides are unioned and aggregated in stages: by identical row, then post, then day. Unlike
    a join, this lets partial aggregation reduce a heavily duplicated post before any shuffle.
    """
    inputs = Inputs(spark, data_dir)
    day_keys = ["subreddit", "submission_date"]
    lake = to_fact_rows(inputs.posts(SUBMISSION), SUBMISSION).withColumn(
        "in_lake", lit(True)
    )
    facts = inputs.table("stored_facts").withColumn("in_lake", lit(False))
    in_lake = col("in_lake")
    is_stored = col("stored") > 0
    versions = (
        lake.unionByName(facts)
        .groupBy(*day_keys, "id", *_MUTABLE_FIELDS)
        .agg(F.max(in_lake).alias("in_lake"), count_if(~in_lake).alias("stored"))
    )
    posts = versions.groupBy(*day_keys, "id").agg(
        F.max(in_lake).alias("in_lake"),
        F.sum("stored").alias("stored"),
        F.max(in_lake & is_stored).alias("current"),
    )
    return posts.groupBy(*day_keys).agg(
        count_if(in_lake).alias("lake_posts"),
        F.sum("stored").alias("stored_rows"),
        count_if(~is_stored).alias("missing_posts"),
        count_if(~in_lake).alias("extra_posts"),
        (F.sum("stored") - count_if(is_stored)).alias("surplus_rows"),
        count_if(in_lake & is_stored & ~col("current")).alias("stale_posts"),
    )


def reconcile_wordcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored counts with counts recomputed from the lake to preview a refresh.

    A term is ``wrong`` unless it is stored exactly once with the recomputed count. Weeks absent
    from the lake aren't reported, because a refresh leaves them unchanged.
    """
    inputs = Inputs(spark, data_dir)
    day_keys = ["subreddit", "submission_date"]
    posts = inputs.posts(SUBMISSION)
    recomputed = daily_wordcounts(posts, SUBMISSION, inputs.lexicon())
    refresh_days = explode_week_days(with_week(posts).select(*WEEKLY_KEYS), SUBMISSION)
    stored = inputs.table("stored_wordcounts").withColumnRenamed("wordcount", "stored")
    with input_sized_partitions(posts):
        stored = join_summary(stored, refresh_days, day_keys, "left_semi")
    terms = (
        repartition_if_large(
            recomputed.unionByName(stored, allowMissingColumns=True),
            [*day_keys, "word"],
        )
        .groupBy(*day_keys, "word")
        .agg(
            F.sum("wordcount").alias("fresh"),
            F.sum("stored").alias("stored"),
            count("stored").alias("copies"),
        )
    )
    in_both = col("fresh").isNotNull() & col("stored").isNotNull()
    is_match = (col("fresh") == col("stored")) & (col("copies") == 1)
    return terms.groupBy(*day_keys).agg(
        count_if(is_match).alias("right_terms"),
        count_if(in_both & ~is_match).alias("wrong_terms"),
        count_if(col("stored").isNull()).alias("missing_terms"),
        count_if(col("fresh").isNull()).alias("extra_terms"),
    )
