"""Warehouse table maintenance: date range deletion and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from threadtally.intervals import Interval, create_dates_df
from threadtally.modes import SUBMISSION, PostMode, get_mode
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.reuse import materialize
from threadtally.plans.loads.facts import get_or_seed_facts
from threadtally.sources.inputs import Inputs
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse


def get_or_seed_wordcounts(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Return the title word count table, initially seeded from ``stored_wordcounts`` if available."""
    counts = warehouse.wordcounts(SUBMISSION)
    if inputs.has("stored_wordcounts"):
        counts.seed(inputs.table("stored_wordcounts"))
    return counts


def get_or_seed_tables(
    inputs: Inputs, warehouse: Warehouse, mode: PostMode = SUBMISSION
) -> list[Table]:
    """Return the mode's fact and word count tables. Only the submission tables have seed data."""
    if mode != SUBMISSION:
        return [warehouse.facts(mode), warehouse.wordcounts(mode)]
    return run_concurrently(
        warehouse.spark,
        lambda: get_or_seed_facts(inputs, warehouse),
        lambda: get_or_seed_wordcounts(inputs, warehouse),
    )


def delete_date_range(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: str = "2022-03-06",
    end: str = "2022-03-13",
    subreddits: Sequence[str] = (),
    mode: str = "submission",
) -> DataFrame:
    """Delete the days from ``start`` up to ``end`` from the fact and word count tables.

    Applies to the given ``subreddits``, or to all if none are given. Returns the remaining row
    count and total per table, subreddit and day. The total sums word counts for the word count
    table, comment counts for submission facts and awards for comment facts.
    """
    post_mode = get_mode(mode)
    warehouse = warehouse or Warehouse.scratch(spark)
    days = Interval.parse(start, end).days()
    scope = create_dates_df(spark, days, post_mode.date_column, subreddits)
    facts, counts = get_or_seed_tables(Inputs(spark, data_dir), warehouse, post_mode)
    run_concurrently(
        spark, *[partial(table.delete, scope) for table in (facts, counts)]
    )
    remaining_facts = _daily_totals("facts", facts, post_mode.counters[0])
    return remaining_facts.unionByName(_daily_totals("wordcounts", counts, "wordcount"))


def repair_stored_wordcounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove duplicates left in the word count table by appending without deleting first.

    Keeps the highest count per key and rewrites only days with duplicate keys. Returns the table
    with each key's number of ``copies`` before deduplication.
    """
    table = get_or_seed_wordcounts(
        Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
    table.recover()
    keys = ["subreddit", "submission_date", "word"]
    duplicates = materialize(
        table.read()
        .groupBy(*keys)
        .agg(F.max("wordcount").alias("wordcount"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    table.replace(duplicates.select(*keys), duplicates)
    return (
        table.read()
        .join(duplicates.drop("wordcount"), keys, "left")
        .fillna(1, ["copies"])
    )


def _daily_totals(table_name: str, table: Table, measure: str) -> DataFrame:
    return (
        table.read()
        .groupBy(
            lit(table_name).alias("table_name"), "subreddit", *table.period_columns
        )
        .agg(
            count("*").alias("row_count"),
            coalesce(F.sum(measure), lit(0)).alias("total"),
        )
    )
