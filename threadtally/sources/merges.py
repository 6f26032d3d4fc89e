"""Idempotent operations for merging rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, when

from threadtally.functions.posts import id_number
from threadtally.operators.ranking import first_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

# Ids increase over time, so a batch touches few ranges. The range count is bounded for any ids.
_IDS_PER_RANGE = 36**5
_ID_RANGES = 1_024


class IdIndex:
    """A secondary index from post ``id`` to the time partitions of a table that may contain it.

    The index is partitioned by numeric id range. Entries are written before their rows and are
    never deleted, so after an interrupted write it may have false positives but no false negatives.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, table: Table, existing: DataFrame
    ) -> None:
        """Open the index. A new index is backfilled from the ``existing`` rows of ``table``."""
        period_fields = ", ".join(
            table.schema[column].simpleString() for column in table.period_columns
        )
        schema = f"id STRING, {period_fields.replace(':', ' ')}, id_range INT"
        self._table = table
        self._entries = warehouse.table(name, schema, ["id_range"], ["id"])
        if not table.is_new():
            self._entries.seed(self._entries_of(existing))

    def record(self, df: DataFrame) -> None:
        """Add index entries for rows that are about to be written."""
        append_new(self._entries, self._entries_of(df), self._entries.schema.names)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the time partitions indexed for the ids in ``df``."""
        self._table.recover()
        entries = read_matching_rows(
            self._entries, _with_id_range(df), ["id_range", "id"]
        )
        return self._table.read().filter(self._table.periods_of(entries).condition())

    def _entries_of(self, df: DataFrame) -> DataFrame:
        return _with_id_range(df).select(self._entries.schema.names).distinct()


def read_merge_candidates(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read a pruned subset of the table that includes every row whose key appears in ``df``.

    Period columns among the keys enable partition pruning. Otherwise a min/max filter on the first
    key enables Parquet data skipping. For lookups by post id, use an ``IdIndex``.
    """
    table.recover()
    existing = table.read()
    if table.is_new():
        return existing.filter(lit(False))
    if set(keys) & set(table.period_columns):
        return existing.filter(table.periods_of(df.select(*keys)).condition())
    min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
    return existing.filter(col(keys[0]).between(lit(min_key), lit(max_key)))


def semi_join_on_keys(
    existing: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key is in ``df``. A small key set avoids shuffling them."""
    return join_summary(existing, df.select(*keys).distinct(), keys, "left_semi")


def read_matching_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the table rows whose key appears in ``df``."""
    candidates = read_merge_candidates(table, df, keys)
    return candidates if table.is_new() else semi_join_on_keys(candidates, df, keys)


def filter_new_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    return df.join(read_matching_rows(table, df, keys), list(keys), "left_anti")


def append_new(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key is not yet in the table."""
    table.append(filter_new_rows(table, df, keys))


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], existing: DataFrame
) -> None:
    """Upsert ``df``, replacing ``existing`` rows with matching keys in any partition."""
    scope_cols = list(dict.fromkeys([*keys, *table.partition_by]))
    matched = existing.join(df, list(keys), "left_semi").select(scope_cols).distinct()
    table.replace(matched.unionByName(df.select(scope_cols)), df)


def filter_newer_rows(
    existing: DataFrame, df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest row per key, unless the same or a later version already exists."""
    existing = existing.select(*keys, col(version_col).alias("_stored"))
    latest = first_per_group(df, keys, [desc(version_col)]).join(
        existing, list(keys), "left"
    )
    is_newer = col("_stored").isNull() | (col(version_col) > col("_stored"))
    return latest.filter(is_newer).drop("_stored")


def increment_idempotently(
    table: Table, increments: DataFrame, total_col: str, batch_id: int
) -> None:
    """Add ``total_col`` to the stored totals, using all other columns as the key.

    Each row stores the ``batch_id`` that last updated it, so replaying that batch is a no-op.
    """
    increments = materialize(increments)
    keys = [column for column in increments.columns if column != total_col]
    existing = read_matching_rows(table, increments, keys).withColumnRenamed(
        total_col, "_stored"
    )
    delta = when(col("batch_id") == batch_id, 0).otherwise(col(total_col))
    updated = increments.join(existing, keys, "left").withColumns(
        {
            total_col: coalesce("_stored", lit(0)) + delta,
            "batch_id": lit(batch_id).cast("bigint"),
        }
    )
    table.replace(increments.select(keys), updated)


def _with_id_range(df: DataFrame) -> DataFrame:
    numeric_id = coalesce(id_number("id"), lit(0))
    return df.withColumn(
        "id_range", (floor(numeric_id / _IDS_PER_RANGE) % _ID_RANGES).cast("int")
    )
