"""Helpers to avoid recomputing expensive DataFrames and expressions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from threadtally.storage import create_scratch_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame as Parquet to the shared checkpoint directory and read it back.

    The result survives executor loss, truncates the lineage and gives Spark accurate size
    statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame while a job writes it to multiple sinks. Lost blocks are recomputed."""
    rows.persist()
    try:
        # Populate the cache eagerly, or concurrent jobs would each compute the DataFrame.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def with_column_no_pushdown(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which would, for example,
    reparse a document for each condition. Wrapping the expression in a generator blocks this.
    """
    return rows.select("*", explode(array(expr)).alias(output_col))
