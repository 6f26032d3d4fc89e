"""Propagation of content deletions to previously stored data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from threadtally.functions.posts import DELETED_AUTHOR
from threadtally.modes import COMMENT, MODES, SUBMISSION, PostMode
from threadtally.operators.captures import filter_latest_captures
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import shuffle_if_large
from threadtally.plans.ingest.lake import captures_table
from threadtally.plans.loads.facts import get_or_seed_facts
from threadtally.sources.inputs import Inputs, lake_table_name
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

# Placeholders that Reddit shows for deleted or removed text.
DELETED_TEXTS = {
    SUBMISSION: ("[deleted by user]",),
    COMMENT: ("[deleted]", "[removed]"),
}


def purge_deleted_content(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Propagate deletions from each post's latest capture to its older captures and fact rows.

    Only affected weekly and daily partitions are rewritten. Returns the rows of both lakes and the
    fact table, with a ``changed`` flag for those that this run modified.
    """
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)

    def purge_mode(mode: PostMode) -> list[DataFrame]:
        lake = captures_table(warehouse, mode)
        lake.seed(inputs.captures(mode))
        lake.recover()
        tables = {lake_table_name(mode): lake}
        if mode == SUBMISSION:
            tables["stored_facts"] = get_or_seed_facts(inputs, warehouse)
        markers = shuffle_if_large(
            materialize(_find_deletion_markers(lake.read(), mode))
        )
        return [_purge(name, table, markers, mode) for name, table in tables.items()]

    submissions, comments = run_concurrently(
        spark, *[partial(purge_mode, mode) for mode in MODES]
    )
    return reduce(DataFrame.union, submissions + comments)


def _find_deletion_markers(captures: DataFrame, mode: PostMode) -> DataFrame:
    """Return the author and text placeholders for posts whose latest capture has a deletion.

    A placeholder is null if that field wasn't deleted.
    """
    author = col("author")
    text = col(mode.text_column)
    is_author_deleted = author == DELETED_AUTHOR
    is_text_deleted = text.isin(*DELETED_TEXTS[mode])
    return filter_latest_captures(captures, is_author_deleted | is_text_deleted).select(
        "id",
        when(is_author_deleted, author).alias("no_author"),
        when(is_text_deleted, text).alias("no_text"),
    )


def _purge(
    table_name: str, table: Table, markers: DataFrame, mode: PostMode
) -> DataFrame:
    table.recover()
    text = mode.text_column
    scope_keys = ["id", *table.partition_by]
    redacted = {
        "author": coalesce("no_author", "author"),
        text: coalesce("no_text", text),
    }
    is_unchanged = redacted["author"].eqNullSafe(col("author")) & redacted[
        text
    ].eqNullSafe(col(text))
    matched = (
        table.read()
        .join(markers, "id")
        .withColumns({**redacted, "changed": ~is_unchanged})
    )
    matched = materialize(matched.select(*table.schema.names, "changed"))
    scope = materialize(matched.filter("changed").select(scope_keys).distinct())
    table.replace(scope, matched.join(shuffle_if_large(scope), scope_keys, "left_semi"))

    unmatched = (
        table.read().join(markers, "id", "left_anti").withColumn("changed", lit(False))
    )
    retrieved = (
        col("retrieved_utc") if "retrieved_utc" in unmatched.columns else lit(None)
    )
    return unmatched.unionByName(matched).select(
        *[
            lit(table_name).alias("table_name"),
            "subreddit",
            "id",
            retrieved.alias("retrieved_utc"),
        ],
        *["author", col(text).alias("post_text"), "changed"],
    )
