"""Document keys, and helpers that join per-document decisions back to the source rows.

A document table has an integer ``doc_id`` and a ``text``. Operators work on narrow rows that carry
a document's ``key`` instead of its text. Both columns may contain duplicates and nulls: rows that
match on both are duplicates of one document and receive the same decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    xxhash64,
)

from threadtally.operators.reuse import materialize

KEY_TYPE = "STRUCT<id: BIGINT, content: BIGINT>"
MAX_BROADCAST_KEYS = 1_000_000

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Build a row's document key. It contains no nulls and sorts by id, with null ids last."""
    return F.struct(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("content"),
    )


def doc_id_from_key(key_column: str) -> Column:
    """Extract the original ``doc_id`` from a key column."""
    return nullif(col(key_column)["id"], lit(_NULL_ID_SENTINEL))


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``docs`` to ``decisions``, which must have at most one row per ``key``.

    Non-key decision columns replace any existing columns of the same name. Decisions grow with the
    corpus and are far larger in memory than their size on disk suggests, so they are never broadcast.
    """
    join_key = temp_column_name()
    decisions = decisions.withColumnRenamed("key", join_key).hint("merge")
    docs = docs.withColumn(join_key, document_key() if key is None else key)
    decision_columns = [column for column in decisions.columns if column != join_key]
    return docs.drop(*decision_columns).join(decisions, join_key, "left").drop(join_key)


def keep_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose document ``key`` is in ``keys_df``."""
    return _filter_by_keys(docs, keys_df, "left_semi")


def exclude_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows whose document ``key`` is in ``keys_df``."""
    return _filter_by_keys(docs, keys_df, "left_anti")


def with_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document ``text`` for each ``key``, deduplicating documents to avoid join fan-out."""
    texts = keep_by_keys(docs.select("doc_id", "text"), keys_df)
    texts = texts.select(document_key().alias("key"), "text").dropDuplicates(["key"])
    return texts.join(keys_df, "key")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_column = temp_column_name()
    df = df.select("*", explode(array(struct)).alias(temp_column))
    names = df.schema[temp_column].dataType.names
    return df.withColumns({name: col(temp_column)[name] for name in names}).drop(
        temp_column
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on document key, broadcasting small key sets to avoid shuffling texts."""
    join_key = temp_column_name()
    keys = materialize(keys_df.select(col("key").alias(join_key)))
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return docs.join(keys, document_key() == col(join_key), how)
