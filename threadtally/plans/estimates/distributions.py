"""Heavy hitters and quantiles from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    inline,
    percentile_approx,
)

from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, with_week, exclude_bot_posts
from threadtally.sources.inputs import Inputs


def approx_heavy_terms(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find the comment terms with a weekly relative frequency of at least ``1 / one_in``.

    A frequent-items sketch with m counters never underestimates, and overestimates by at most
    3.5 / m of the week's total. With ``10 * one_in`` counters, no heavy hitter is missed and the
    error stays under half the threshold. Rare terms are never shuffled.
    """
    inputs = Inputs(spark, data_dir)
    comments = with_week(exclude_bot_posts(inputs.posts(COMMENT)))
    top_terms = expr(f"approx_top_k(word, {2 * one_in}, {10 * one_in})")
    return (
        inputs.lexicon()
        .with_terms(comments, "body")
        .select("week_start", explode_outer("terms").alias("word"))
        .filter("word IS NOT NULL")
        .groupBy("week_start")
        .agg(top_terms.alias("heaviest"), count("*").alias("week_total"))
        .select(
            "week_start", inline("heaviest").alias("word", "estimate"), "week_total"
        )
        .filter(col("estimate") * one_in >= col("week_total"))
    )


def approx_engagement_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of comments per submission for each week.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    posts = with_week(exclude_bot_posts(Inputs(spark, data_dir).posts(SUBMISSION)))
    quantiles = percentile_approx("num_comments", [0.5, 0.9, 0.99], accuracy)
    return (
        posts.filter(col("num_comments") >= 0)
        .groupBy(*WEEKLY_KEYS)
        .agg(
            count("*").alias("posts"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
            F.max("num_comments").alias("max_comments"),
        )
    )
