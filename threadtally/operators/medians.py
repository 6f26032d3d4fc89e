"""Exact medians computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, when

from threadtally.operators.reuse import materialize

_BUCKET_BITS = 12


def build_median_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Compute the ``frequency`` and any extra ``aggregates`` of each integer value per group.

    ``lower_middle`` and ``upper_middle`` hold the value on the rows that cover the two middle ranks
    of the group's non-null values, and are null elsewhere. Ranks are computed within buckets of
    4,096 values, then offset by a cumulative count over one summary row per bucket.
    """
    bucket_keys = [*keys, "_band"]
    histogram = materialize(
        df.groupBy(*keys, value_column)
        .agg(
            count("*").alias("frequency"),
            count(value_column).alias("_known"),
            *aggregates,
        )
        .withColumn("_band", shiftright(coalesce(value_column, lit(0)), _BUCKET_BITS))
    )
    n_non_null = F.sum("_known")
    buckets = histogram.groupBy(bucket_keys).agg(n_non_null.alias("_known"))
    buckets = buckets.select(
        *bucket_keys,
        (
            n_non_null.over(Window.partitionBy(*keys).orderBy("_band")) - col("_known")
        ).alias("_below"),
        (n_non_null.over(Window.partitionBy(*keys)) / 2).alias("_half"),
    )
    last_rank = col("_below") + n_non_null.over(
        Window.partitionBy(bucket_keys).orderBy(value_column)
    )
    n_before = last_rank - col("_known")
    midpoint = col("_half")
    return histogram.join(buckets, bucket_keys).select(
        *histogram.drop("_known", "_band").columns,
        when((n_before < midpoint) & (midpoint <= last_rank), col(value_column)).alias(
            "lower_middle"
        ),
        when((n_before <= midpoint) & (midpoint < last_rank), col(value_column)).alias(
            "upper_middle"
        ),
    )
