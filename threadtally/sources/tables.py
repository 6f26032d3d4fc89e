"""Partitioned tables with idempotent, recoverable updates."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import shuffle_if_large
from threadtally.sources.claims import PartitionLock, claimed
from threadtally.storage import (
    Folder,
    WorkFolder,
    get_java_class,
    isolated_write_options,
)

# Directory name that Spark uses for an empty-string partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
_OVERWRITE_MODE = "partitionOverwriteMode"
_STAGING, _CLAIMS = "_staging", "_claims"
_PERIODS_NOTE = "periods.json"
_EMPTIED_NOTE = "emptied.json"
_TO_REPLACE = "TO_REPLACE"
_TO_APPEND = "TO_APPEND"
_PUBLISHED = "PUBLISHED"
_SEEDING, _SEEDED = "_SEEDING", "_SEEDED"


def quote_literal(value: object) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    escaped = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", str(value))
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Validate a dataset or table name and quote it for Spark SQL."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"Names of datasets and tables take letters, digits and _ only: {name!r}"
        )
    return f"`{name}`"


@dataclass(frozen=True)
class Periods:
    """A set of table periods (days or weeks), identified by their column values as strings."""

    columns: tuple[str, ...]
    values: frozenset[tuple[str, ...]]

    @classmethod
    def of(cls, columns: Sequence[str], values: Iterable[Sequence[object]]) -> Periods:
        """Build periods from tuples of column values, converting each value to a string."""
        return cls(
            tuple(columns), frozenset(tuple(map(str, value)) for value in values)
        )

    def condition(self) -> Column:
        """Return a predicate for these periods that prunes partitions before file listing."""
        if not self.values:
            return lit(False)
        columns_sql = ", ".join(f"CAST({column} AS STRING)" for column in self.columns)
        values_sql = ", ".join(
            quote_literal("/".join(value)) for value in sorted(self.values)
        )
        return expr(f"concat_ws('/', {columns_sql}) IN ({values_sql})")


class Table:
    """An external, partitioned catalog table, created on first use.

    File-based tables support neither DELETE nor MERGE, so an update rewrites the affected
    partitions. Retained rows have no other copy, so they are staged with the new rows before any
    partition is overwritten. If a commit is interrupted, the next writer completes it.

    The partition columns before ``subreddit`` identify a period, such as a day or a mode's week.
    Only periods are collected to the driver; their subreddits are matched by joins. Writes to
    different periods run concurrently, while writes to the same period are serialized.

    Partition columns must not be null. Files are sorted by ``sort_by`` to enable data skipping
    within a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)
        period_depth = [*partition_by, "subreddit"].index("subreddit", 1)
        self.period_columns = self.partition_by[:period_depth]
        self.sort_by = tuple(sort_by)
        self._format = file_format
        self._options = dict(options or {})
        self.folder.create()
        self._declare(name, "dynamic")
        if f"{_OVERWRITE_MODE}=dynamic" not in self._storage_properties():
            raise ValueError(
                f"{name} wasn't made by this library; a write would empty it"
            )
        if not self.is_new():
            spark.catalog.recoverPartitions(name)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self._as_declared(self.spark.table(self.name))

    def is_new(self) -> bool:
        """Return whether the table has no partitions."""
        return not self.folder.has_any("*=*")

    def periods_of(self, df: DataFrame) -> Periods:
        """Collect the distinct periods in ``df``, using whichever period columns it contains."""
        columns = [column for column in self.period_columns if column in df.columns]
        distinct_df = df.select(columns).distinct()
        periods_df = distinct_df.select(
            [col(column).cast("string") for column in columns]
        )
        return Periods.of(columns, periods_df.collect())

    def partition_location(self, *values: object) -> str | None:
        """Return the directory URI of a partition or period, or None if it is missing or empty."""
        catalog_utils = get_java_class(self.spark, _CATALOG_UTILS_CLASS)
        segments = map(
            catalog_utils.getPartitionPathString, self.partition_by, map(str, values)
        )
        folder = self.folder / "/".join(segments)
        return folder.uri if folder.has_any("[!_.]*") else None

    def seed(self, df: DataFrame) -> None:
        """Run the initial load of a new table once, retrying only if it was interrupted."""
        if self.folder.has(_SEEDED):
            return
        with self._writing():
            if not self.folder.has(_SEEDED) and (
                self.is_new() or self.folder.has(_SEEDING)
            ):
                self.folder.write_note(_SEEDING)
                self._insert(df, overwrite=True)
            self.folder.write_note(_SEEDED)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files. A failure may leave a partial write."""
        with self._writing():
            self._insert(df, overwrite=False)

    def append_all(self, df: DataFrame) -> None:
        """Stage and append rows so that recovery can complete a partial write.

        The rows must not already exist in the table.
        """
        with self._writing() as lock, self._change(lock, _TO_APPEND) as staging_dir:
            self._stage(staging_dir, df)

    def replace(
        self, scope: DataFrame, df: DataFrame, repeatable: bool = False
    ) -> None:
        """Delete the rows that match ``scope`` on all of its columns, and insert ``df``.

        ``scope`` must include the period columns. Partitions left empty are cleared. A new row
        outside the scope's periods fails the write before anything is overwritten.

        Set ``repeatable`` if a rerun can recompute ``df`` without reading this table. Staging is
        then skipped when no existing rows need to be retained.
        """
        if not set(self.period_columns) <= set(scope.columns):
            raise ValueError(f"The scope must have the columns {self.period_columns}")
        if self.is_new():
            with self._writing():
                if self.is_new():
                    self._insert(df, overwrite=True)
                    return
        scope = materialize(scope)
        periods = self.periods_of(scope)
        scope = shuffle_if_large(scope)
        df = self._confined(df, periods)
        with self._writing(periods) as lock:
            existing_df = self._stored(periods)
            retained_df = existing_df.join(scope, scope.columns, "left_anti")
            if repeatable and retained_df.isEmpty():
                self._publish(lock, df, self._emptied(existing_df, df))
                return
            with self._change(lock, _TO_REPLACE) as staging_dir:
                if self.period_columns == self.partition_by:
                    periods_to_clear = self._emptied(
                        existing_df,
                        self._stage(staging_dir, retained_df.unionByName(df)),
                    )
                else:
                    df = self._stage(staging_dir, df)
                    periods_to_clear = self._emptied(
                        existing_df, retained_df.unionByName(df)
                    )
                    changed_df = existing_df.join(
                        scope, scope.columns, "left_semi"
                    ).unionByName(df)
                    self._stage(
                        staging_dir,
                        self._displaced(retained_df, changed_df, periods_to_clear),
                    )
                staging_dir.write_note(
                    _PERIODS_NOTE, json.dumps(sorted(periods.values))
                )
                staging_dir.write_note(
                    _EMPTIED_NOTE, json.dumps(sorted(periods_to_clear.values))
                )

    def delete(self, scope: DataFrame) -> None:
        """Delete any rows that match ``scope`` on all of its columns."""
        self.replace(scope, self._no_rows(), repeatable=True)

    def recover(self) -> None:
        """Complete all interrupted commits."""
        if self._unfinished(None):
            with self._writing():
                pass

    @contextmanager
    def _writing(self, periods: Periods | None = None) -> Iterator[PartitionLock]:
        """Lock the periods, or the whole table, and complete their pending commits."""
        if periods is not None:
            with claimed(
                self.folder / _CLAIMS, list(map(repr, periods.values))
            ) as lock:
                if not self._unfinished(periods):
                    yield lock
                    return
        with claimed(self.folder / _CLAIMS, None) as lock:
            for staging_dir in self._unfinished(None):
                self._finish(lock, staging_dir, resumed=True)
            yield lock

    @contextmanager
    def _change(self, lock: PartitionLock, operation_marker: str) -> Iterator[Folder]:
        """Yield a staging directory and commit its contents if the block succeeds."""
        staging_dir = WorkFolder(self.spark, f"{self.folder.uri}/{_STAGING}", "change")
        try:
            yield staging_dir
            lock.confirm()
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.write_note(operation_marker)
        self._finish(lock, staging_dir)
        # Remove the marker first so a partially deleted directory can't look like a pending commit.
        staging_dir.remove_note(operation_marker)
        staging_dir.remove()

    def _unfinished(self, periods: Periods | None) -> list[Folder]:
        """List the staging directories of pending commits that overlap the periods.

        If the caller holds the lock, their original writers are no longer active.
        """

        def overlaps_periods(staging_dir: Folder) -> bool:
            staged_periods = self._noted(staging_dir, _PERIODS_NOTE)
            return periods is None or bool(staged_periods.values & periods.values)

        return [
            staging_dir
            for staging_dir in (self.folder / _STAGING).children()
            if not staging_dir.has(_PUBLISHED)
            and (
                staging_dir.has(_TO_APPEND)
                or (staging_dir.has(_TO_REPLACE) and overlaps_periods(staging_dir))
            )
        ]

    def _finish(
        self, lock: PartitionLock, staging_dir: Folder, resumed: bool = False
    ) -> None:
        if staging_dir.has(_TO_REPLACE):
            self._publish(
                lock, self._staged(staging_dir), self._noted(staging_dir, _EMPTIED_NOTE)
            )
        elif resumed:
            self._insert(
                self._staged(staging_dir).exceptAll(self.read()), overwrite=False
            )
        else:
            self._insert(self._staged(staging_dir), overwrite=False)
        staging_dir.write_note(_PUBLISHED)

    def _publish(
        self, lock: PartitionLock, df: DataFrame, periods_to_clear: Periods
    ) -> None:
        lock.confirm()
        if periods_to_clear.values:
            self._clear(periods_to_clear)
        self._insert(df, overwrite=True)

    def _stored(self, periods: Periods) -> DataFrame:
        """Read the periods by path, since the catalog may not reflect other writers' changes."""
        paths = list(
            filter(
                None, (self.partition_location(*period) for period in periods.values)
            )
        )
        if not paths:
            return self._no_rows()
        reader = self.spark.read.options(basePath=self.folder.uri, **self._options)
        return self._as_declared(reader.load(paths, self._format, self.schema))

    def _emptied(self, existing_df: DataFrame, remaining_df: DataFrame) -> Periods:
        """Return the periods in which an existing partition would be left empty."""
        before_df = existing_df.select(*self.partition_by, lit(False).alias("_remains"))
        combined_df = before_df.union(
            remaining_df.select(*self.partition_by, lit(True))
        )
        status_df = combined_df.groupBy(*self.partition_by).agg(
            F.max("_remains").alias("_remains")
        )
        return self.periods_of(status_df.filter("NOT _remains"))

    def _displaced(
        self, retained_df: DataFrame, changed_df: DataFrame, periods_to_clear: Periods
    ) -> DataFrame:
        """Return the retained rows to rewrite: those in changed partitions or cleared periods."""
        partitions_df = materialize(changed_df.select(*self.partition_by).distinct())
        rewrite_df = retained_df.filter(~periods_to_clear.condition()).join(
            partitions_df, partitions_df.columns, "left_semi"
        )
        return rewrite_df.unionByName(retained_df.filter(periods_to_clear.condition()))

    def _confined(self, df: DataFrame, periods: Periods) -> DataFrame:
        column = periods.columns[0]
        scope_error = raise_error(
            f"A row for {self.name} lies outside the partitions being replaced"
        )
        validated_col = when(periods.condition(), col(column)).otherwise(scope_error)
        return df.withColumn(column, validated_col).select(self.schema.names)

    def _stage(self, staging_dir: Folder, df: DataFrame) -> DataFrame:
        df.select(self.schema.names).write.mode("append").parquet(
            f"{staging_dir.uri}/rows"
        )
        return self._staged(staging_dir)

    def _staged(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir.uri}/rows")

    def _noted(self, staging_dir: Folder, filename: str) -> Periods:
        return Periods.of(
            self.period_columns, json.loads(staging_dir.read_note(filename) or "[]")
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        # Rebalance to write one file per small partition and split large ones across tasks.
        rebalanced_df = df.select(self.schema.names).hint(
            "rebalance", *self.partition_by
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            *dict.fromkeys(self.partition_by + self.sort_by)
        )
        insert_sql = f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {_insert_target(self.name)} BY NAME"
        df.sparkSession.sql(insert_sql + " SELECT * FROM {ordered}", ordered=sorted_df)

    def _clear(self, periods: Periods) -> None:
        """Truncate whole periods, using one statement per period regardless of subreddit count."""
        # Dropping a partition of an external table leaves its data files behind, and only a
        # static overwrite clears partitions that have no incoming rows.
        temp_table = f"{self.name.removesuffix('`')}_{uuid.uuid4().hex}`"
        nulls = ", ".join(["NULL"] * (len(self.schema) - len(periods.columns)))
        self._declare(temp_table, "static")
        try:
            for period in sorted(periods.values):
                clause = self._partition_clause(
                    period, *self.partition_by[len(period) :]
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {_insert_target(temp_table)} {clause} SELECT {nulls} LIMIT 0"
                )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
        clauses = ", ".join(map(self._partition_clause, periods.values))
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _declare(self, name: str, overwrite_mode: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING {self._format}"
            f" OPTIONS ({_sql_options({_OVERWRITE_MODE: overwrite_mode, **self._options})})"
            f" PARTITIONED BY ({', '.join(self.partition_by)})"
            f" LOCATION {quote_literal(self.folder.uri)}"
        )

    def _partition_clause(
        self, static_values: Sequence[object], *dynamic_columns: str
    ) -> str:
        literals = (
            quote_literal(value) if value != "" else "NULL" for value in static_values
        )
        static_specs = map("{} = {}".format, self.partition_by, literals)
        return f"PARTITION ({', '.join([*static_specs, *dynamic_columns])})"

    def _storage_properties(self) -> str:
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        return next(
            (row.data_type for row in details if row.col_name == "Storage Properties"),
            "",
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return df.fillna("", list(self.partition_by)).select(self.schema.names)

    def _no_rows(self) -> DataFrame:
        nulls = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(nulls).filter(lit(False))


def _insert_target(name: str) -> str:
    return f"{name} WITH ({_sql_options(isolated_write_options())})"


def _sql_options(options: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in options.items()
    )
