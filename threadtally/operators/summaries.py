"""Join group-level aggregates back to individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadtally.operators.reuse import materialize

MAX_BROADCAST_ROWS = 100_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary with one row per key.

    A window would process a hot key in a single task. So would joining directly to an aggregation,
    because Spark splits a skewed join only if both sides come directly from a shuffle. With the
    summary materialized, Spark broadcasts it if it is small and splits the hot keys otherwise.
    """
    return df.join(materialize(summary_df), list(join_keys), how)


def shuffle_if_large(materialized_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a materialized DataFrame has too many rows to broadcast.

    Spark decides whether to broadcast based on file size. Keys compress so well that it would
    otherwise collect and broadcast millions of them for every join.
    """
    return (
        materialized_df.hint("shuffle_hash")
        if materialized_df.count() > MAX_BROADCAST_ROWS
        else materialized_df
    )
