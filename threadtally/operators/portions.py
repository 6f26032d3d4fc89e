"""Partition sizing that bounds per-task work in steps with high row fan-out.

Spark sizes tasks by input bytes. A short text can explode into many terms or pairs, each with an
entry in the task's aggregation state, so these steps are sized by output row count instead.

Spark also caps a shuffle at the session's partition count, regardless of data volume. The
surrounding sorts and aggregations therefore run with settings scaled to their input size.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from threadtally.operators.reuse import materialize
from threadtally.storage import file_size

ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 8 << 20
SMALL_INPUT_BYTES = 8 << 20
_SMALL_INPUT_FILES = 200

# Per session with active scopes: its original settings and the task count each scope requested.
_ACTIVE_SCOPES: dict[object, tuple[dict[str, str | None], list[int]]] = {}
_ACTIVE_SCOPES_LOCK = threading.Lock()


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files are too small to justify running a job to size the data."""
    files = df.inputFiles()
    if not 0 < len(files) <= _SMALL_INPUT_FILES:
        return False
    return sum(file_size(df.sparkSession, uri) for uri in files) <= SMALL_INPUT_BYTES


def portions(materialized_df: DataFrame, fan_out: Column) -> int:
    """Return the partition count needed if each row yields ``fan_out`` rows. Triggers a scan."""
    (output_rows,) = materialized_df.agg(F.sum(fan_out)).first()
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((output_rows or 0) / ROWS_PER_TASK), parallelism)


def repartition_if_large(materialized_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, counting rows to size the partitions, unless the input is small.

    Use this before a grouping where partial aggregation barely reduces the data, since one task
    would otherwise hold every row of a highly compressed file.
    """
    return (
        materialized_df
        if is_small_input(materialized_df)
        else materialized_df.repartition(portions(materialized_df, lit(1)), *keys)
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a partition count scaled to its input, unless the input is small."""
    if is_small_input(df):
        return df
    with input_sized_partitions(df):
        return materialize(df)


def input_sized_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that gives jobs one task per ``BYTES_PER_TASK`` of input files.

    When there are many files, their total size is estimated from an evenly spaced sample.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sample_sizes = [
        file_size(spark, uri) for uri in files[:: len(files) // _SMALL_INPUT_FILES + 1]
    ]
    total_bytes = sum(sample_sizes) / len(sample_sizes) * len(files) if files else 0
    return shared_among(spark, math.ceil(total_bytes / BYTES_PER_TASK))


@contextmanager
def shared_among(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use ``tasks`` partitions for scans and shuffles, if above default parallelism.

    Unlike ``repartition``, this preserves partial aggregation before the shuffle, so hot keys
    don't cause skew. The settings are session-wide. When scopes overlap, on any thread, the
    largest request applies, and the last scope to exit restores the original settings.
    """
    if tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    session = spark._jsparkSession
    with _ACTIVE_SCOPES_LOCK:
        current_settings = {
            key: spark.conf.get(key, None) for key in _partition_settings(tasks)
        }
        original_settings, requested_tasks = _ACTIVE_SCOPES.setdefault(
            session, (current_settings, [])
        )
        requested_tasks.append(tasks)
        _apply_settings(spark, _partition_settings(max(requested_tasks)))
    try:
        yield
    finally:
        with _ACTIVE_SCOPES_LOCK:
            requested_tasks.remove(tasks)
            if not requested_tasks:
                del _ACTIVE_SCOPES[session]
            _apply_settings(
                spark,
                (
                    _partition_settings(max(requested_tasks))
                    if requested_tasks
                    else original_settings
                ),
            )


def _partition_settings(tasks: int) -> dict[str, str]:
    return {
        "spark.sql.files.minPartitionNum": str(tasks),
        "spark.sql.shuffle.partitions": str(tasks),
        # AQE coalesces by compressed size, which greatly underestimates aggregation memory.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
