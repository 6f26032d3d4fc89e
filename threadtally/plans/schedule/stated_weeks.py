"""Reprocess selected weekly lake files into the fact and count tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadtally.intervals import BatchFilter
from threadtally.modes import get_mode
from threadtally.operators.parallel import run_concurrently
from threadtally.plans.loads.facts import load_weekly_files
from threadtally.plans.loads.upkeep import get_or_seed_tables
from threadtally.plans.wordcounts.daily import count_weekly_files
from threadtally.sources.inputs import Inputs
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse


def rerun_stated_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: Sequence[str] = ("stocks/2022-03-06", "2022-03-13"),
    mode: str = "submission",
) -> DataFrame:
    """Reload and recount the given weekly lake files, each overwriting only its own seven days.

    A run is ``SUBREDDIT/SUNDAY``, or just a Sunday for all files of that week. Returns the union
    of both tables: each fact's id and first counter, and each word and its count.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    post_mode = get_mode(mode)
    facts, counts = get_or_seed_tables(inputs, warehouse, post_mode)
    captures = inputs.captures(post_mode)
    lexicon = inputs.lexicon()
    for subreddit, _, sunday in (run.rpartition("/") for run in runs):
        batch_filter = BatchFilter.parse([subreddit] if subreddit else [], sunday)
        run_concurrently(
            spark,
            partial(load_weekly_files, captures, warehouse, post_mode, batch_filter),
            partial(
                count_weekly_files,
                captures,
                lexicon,
                warehouse,
                post_mode,
                batch_filter,
            ),
        )
    stored_facts = _read_item_amounts("facts", facts, "id", post_mode.counters[0])
    return stored_facts.union(
        _read_item_amounts("wordcounts", counts, "word", "wordcount")
    )


def _read_item_amounts(
    table_name: str, table: Table, item_col: str, amount_col: str
) -> DataFrame:
    return table.read().select(
        lit(table_name).alias("table_name"),
        "subreddit",
        *table.period_columns,
        col(item_col).alias("item"),
        col(amount_col).alias("amount"),
    )
