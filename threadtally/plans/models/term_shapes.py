"""Forecasting and clustering of term count time series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

from threadtally.functions.dates import floor_to_sunday
from threadtally.operators.reuse import materialize
from threadtally.plans.trends.counts import TERM_KEYS, day_counts
from threadtally.sources.inputs import Inputs

_TEST_DAYS = 7
_SEED = 7


def term_count_forecast(
    spark: SparkSession,
    data_dir: str,
    min_active_days: int = 14,
    half_life_days: float = 5.0,
) -> DataFrame:
    """Forecast each regularly used term's daily counts, holding out the last stored week.

    A forecast is the term's exponentially weighted level times a day-of-week factor shared by all
    terms. Both are fitted to the square roots of the counts to limit the influence of past spikes.
    A day's weight in the level halves every ``half_life_days``.
    """
    inputs = Inputs(spark, data_dir)
    day = col("submission_date")
    first_day, last_day = (
        inputs.table("stored_wordcounts").agg(F.min(day), F.max(day)).first()
    )
    history_days = (last_day - first_day).days + 1 - _TEST_DAYS if last_day else 0
    test_start = date_sub(lit(last_day).cast("date"), _TEST_DAYS - 1)

    offset = datediff(day, test_start)
    sqrt_count = when(offset < 0, sqrt("wordcount"))
    series = materialize(
        day_counts(inputs)
        .groupBy(*TERM_KEYS)
        .agg(
            F.count(sqrt_count).alias("active_days"),
            F.sum(sqrt_count * F.pow(2, offset / half_life_days)).alias("recent"),
            _sum_by_period(pmod(offset, lit(7)), range(7), sqrt_count).alias(
                "weekday_roots"
            ),
            _sum_by_period(offset, range(_TEST_DAYS), col("wordcount")).alias(
                "actuals"
            ),
        )
        .filter(col("active_days") >= min_active_days)
    )

    factors = _weekday_factors(series, history_days)
    total_weight = sum(
        2 ** (n / half_life_days) * factors[n % 7] for n in range(-history_days, 0)
    )
    forecast = (
        col("recent") / (total_weight or 1.0) * get(lit(factors), "offset")
    ) ** 2
    return series.select("*", posexplode("actuals").alias("offset", "actual")).select(
        *TERM_KEYS,
        date_add(test_start, "offset").alias("submission_date"),
        "actual",
        forecast.alias("forecast"),
    )


def term_trend_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, min_total: int = 20
) -> DataFrame:
    """Cluster terms with k-means on their weekly counts, normalized by each term's total.

    ``distance`` is the Euclidean distance from a term's feature vector to its cluster centroid.
    """
    inputs = Inputs(spark, data_dir)
    week = floor_to_sunday("submission_date")
    (weeks,) = (
        inputs.table("stored_wordcounts").agg(sort_array(collect_set(week))).first()
    )
    weekly_counts = _sum_by_period(week, weeks, col("wordcount")).cast("array<double>")
    term_vectors = materialize(
        day_counts(inputs)
        .groupBy(*TERM_KEYS)
        .agg(F.sum("wordcount").alias("total"), weekly_counts.alias("shape"))
        .filter(col("total") >= min_total)
        .withColumn("shape", transform("shape", lambda count: count / col("total")))
    ).withColumn("features", array_to_vector("shape"))
    if term_vectors.isEmpty():
        return term_vectors.selectExpr(
            *TERM_KEYS, "total", "0 AS cluster_id", "0D AS distance"
        )

    kmeans = KMeans(
        k=clusters, seed=_SEED, maxIter=20, tol=1e-2, predictionCol="cluster_id"
    )
    clustered = kmeans.fit(term_vectors).transform(term_vectors)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    centroids = broadcast(clustered.groupBy("cluster_id").agg(centroid))
    return clustered.join(centroids, "cluster_id").select(
        *TERM_KEYS, "total", "cluster_id", distance.alias("distance")
    )


def _sum_by_period(
    period_col: Column, periods: Iterable[object], value: Column
) -> Column:
    """Return an array with the sum of ``value`` per period, using 0 for empty periods."""
    sums = [F.sum(when(period_col == period, value)) for period in periods]
    return array(*[coalesce(total, lit(0)) for total in sums])


def _weekday_factors(series: DataFrame, history_days: int) -> list[float]:
    """Return each weekday's mean daily total over all series, ordered from the first test day."""
    totals = series.agg(*[F.sum(get("weekday_roots", n)) for n in range(7)]).first()
    day_counts = [
        len(range(weekday - 7, -history_days - 1, -7)) for weekday in range(7)
    ]
    return [(total or 0.0) / max(count, 1) for total, count in zip(totals, day_counts)]
