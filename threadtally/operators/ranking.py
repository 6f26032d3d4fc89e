"""Ranking and running aggregates that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from threadtally.functions import ColumnOrName
from threadtally.operators.reuse import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
MAX_CANDIDATES_PER_TASK = 1_000_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark pushes small row-number limits below the shuffle, so each task emits at most ``limit``
    rows even for a hot key. With very many tasks, candidates are first reduced in salted
    subgroups. Large limits are not pushed down and are ranked using range partitioning instead.
    """
    conf = df.sparkSession.conf
    if limit > int(conf.get(_GROUP_LIMIT_SETTING)):
        ranked = with_row_index(df, keys, order_by, rank_col).filter(
            col(rank_col) < limit
        )
        return ranked.withColumn(rank_col, (col(rank_col) + 1).cast("int"))

    num_salts = (
        limit * int(conf.get("spark.sql.shuffle.partitions")) // MAX_CANDIDATES_PER_TASK
        + 1
    )
    if num_salts > 1:
        df = df.withColumn("_heat", spark_partition_id() % num_salts)
        df = _top_n_by_window(df, [*keys, "_heat"], order_by, limit, rank_col).drop(
            "_heat", rank_col
        )
    return _top_n_by_window(df, keys, order_by, limit, rank_col)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Each task keeps one row per group before the shuffle."""
    return _top_n_by_window(df, keys, order_by, 1, "_rank").drop("_rank")


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], index_col: str
) -> DataFrame:
    """Add a 0-based row index within each group, or a global index if ``keys`` is empty."""
    return with_preceding_aggregates(
        df, keys, order_by, {index_col: (F.sum, lit(1))}
    ).fillna(0, [index_col])


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregations: dict[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, or null if there are none.

    ``aggregations`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its argument.
    ``keys`` must not be null.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    evenly, regardless of group boundaries. A window runs within each partition, and its result is
    combined with the group's partial aggregates from preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both branches the same partition ids.
    partitioned = materialize(partitioned)
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice").orderBy(*order_by).rowsBetween(*frame)
    )

    partial_aggs, carry_cols, output_cols = [], [], []
    for name, (agg_func, input_col) in aggregations.items():
        partial_aggs.append(agg_func(input_col).alias(name))
        carry_cols.append(
            agg_func(name).over(preceding_partitions).alias(f"_carried_{name}")
        )
        carry_agg = col(f"_carried_{name}")
        local_agg = agg_func(input_col).over(preceding_rows)
        output_cols.append(_COMBINERS[agg_func](carry_agg, local_agg).alias(name))

    summaries = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*partial_aggs)
        .select(*keys, "_slice", *carry_cols)
    )
    return partitioned.join(summaries, [*keys, "_slice"]).select(
        *df.columns, *output_cols
    )


def _top_n_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_COMBINERS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}
