"""Replace tokens in an array column using a lookup table. Unmapped tokens are left unchanged."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    crc32,
    get,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from threadtally.operators.reuse import materialize, with_column_no_pushdown

_ENTRIES_PER_BUCKET = 2


class BroadcastTokenMap:
    """A small lookup table, broadcast to every task so that arrays are mapped without a shuffle.

    Spark map lookups are linear scans, so the table is stored as an array of small hash buckets,
    indexed by the token's CRC32 checksum.
    """

    def __init__(self, spark: SparkSession, replacements: Mapping[str, str]) -> None:
        self._spark = spark
        self._replacements = replacements
        self._bucket_count = len(replacements) // _ENTRIES_PER_BUCKET + 1

    def apply(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add the mapped ``tokens`` as ``output_col``."""

        def replace_token(token: Column) -> Column:
            bucket_index = (crc32(token.cast("binary")) % self._bucket_count).cast(
                "int"
            )
            return coalesce(try_element_at(get("_buckets", bucket_index), token), token)

        # A lambda can't reference a subquery, so expose the lookup table as a column. Computing
        # the tokens separately keeps that column in its own projection, which Spark inlines
        # instead of copying the lookup table into every row.
        df = with_column_no_pushdown(df, output_col, tokens).withColumn(
            "_buckets", self._buckets.scalar()
        )
        return df.withColumn(output_col, transform(output_col, replace_token)).drop(
            "_buckets"
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        buckets: list[list[tuple[str, str]]] = [[] for _ in range(self._bucket_count)]
        for token, replacement in self._replacements.items():
            buckets[zlib.crc32(token.encode()) % self._bucket_count].append(
                (token, replacement)
            )
        bucket_array = pa.array([buckets], pa.list_(pa.map_(pa.string(), pa.string())))
        return self._spark.createDataFrame(pa.table({"buckets": bucket_array}))


class JoinedTokenMap:
    """A lookup table of any size (unique ``token`` to ``replacement``), joined to exploded tokens."""

    def __init__(self, lookup_df: DataFrame) -> None:
        self._entries = lookup_df

    def apply(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add the mapped ``tokens`` as ``output_col``."""
        indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
        positioned_token = struct(
            "position", coalesce("replacement", "token").alias("token")
        )
        mapped = (
            indexed.select("_row", posexplode(tokens).alias("position", "token"))
            .join(self._entries, "token", "left")
            .groupBy("_row")
            .agg(
                sort_array(collect_list(positioned_token))
                .getField("token")
                .alias(output_col)
            )
        )
        joined = indexed.join(mapped, "_row", "left").drop("_row")
        return joined.withColumn(output_col, coalesce(output_col, array()))


TokenMap = BroadcastTokenMap | JoinedTokenMap
