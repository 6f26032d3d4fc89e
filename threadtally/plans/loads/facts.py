"""Fact table load strategies: weekly overwrite, incremental append and upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from threadtally.functions.dates import in_week
from threadtally.functions.posts import id_number
from threadtally.intervals import ALL_BATCHES, BatchFilter
from threadtally.modes import COMMENT, SUBMISSION, PostMode
from threadtally.operators.captures import (
    FILE_KEYS,
    to_fact_rows,
    get_latest_captures,
    explode_week_days,
)
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.sources.inputs import SCHEMAS, Inputs, lake_table_name
from threadtally.sources.merges import upsert
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse


def load_weekly_files(
    captures: DataFrame,
    warehouse: Warehouse,
    mode: PostMode,
    chosen: BatchFilter = ALL_BATCHES,
) -> Table:
    """Load each selected weekly file, overwriting its subreddit's seven days in the fact table.

    Rows dated outside their file's week go to a rejected-rows table, because reruns would never
    delete them and duplicates would accumulate. Selected files are deduplicated independently, so
    the result is the same whether they are loaded together, separately or concurrently. An
    unfiltered load also deduplicates posts across files.
    """
    captures = captures.filter(chosen.files())
    batches = chosen.batches(captures, "file_week")
    in_range = in_week("created_utc", "file_week")
    posts = get_latest_captures(
        captures.filter(in_range), *(FILE_KEYS if chosen else ())
    )
    rejected = warehouse.table(
        f"{mode.name}_rejected", SCHEMAS[lake_table_name(mode)], ["file_week"]
    )
    facts = warehouse.facts(mode)
    files = batches.withColumnRenamed("week_start", "file_week")
    run_concurrently(
        warehouse.spark,
        lambda: facts.replace(
            explode_week_days(batches, mode), to_fact_rows(posts, mode), repeatable=True
        ),
        lambda: rejected.replace(files, captures.filter(~in_range), repeatable=True),
    )
    return facts


def get_or_seed_facts(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Return the submission fact table, initially seeded from ``stored_facts`` if available."""
    facts = warehouse.facts(SUBMISSION)
    if inputs.has("stored_facts"):
        facts.seed(inputs.table("stored_facts"))
    return facts


def load_submission_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddits: Sequence[str] = (),
    start: str = "",
    end: str = "",
) -> DataFrame:
    """Load the weekly lake files into the submission fact table, overwriting each week's days.

    All files are loaded unless filtered by ``subreddits`` or by weeks from ``start`` up to ``end``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    get_or_seed_facts(inputs, warehouse)
    batch_filter = BatchFilter.parse(subreddits, start, end)
    return load_weekly_files(
        inputs.captures(SUBMISSION), warehouse, SUBMISSION, batch_filter
    ).read()


def load_comment_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddits: Sequence[str] = (),
    start: str = "",
    end: str = "",
) -> DataFrame:
    """Create and load the comment fact table on the first run; later runs overwrite whole weeks."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    batch_filter = BatchFilter.parse(subreddits, start, end)
    return load_weekly_files(
        inputs.captures(COMMENT), warehouse, COMMENT, batch_filter
    ).read()


def append_new_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new submissions, using each subreddit's highest stored id as a high-water mark.

    This is the cheapest load, as it rewrites nothing. It neither backfills gaps below that id nor
    updates counters.
    """
    inputs = Inputs(spark, data_dir)
    facts = get_or_seed_facts(inputs, warehouse or Warehouse.scratch(spark))
    facts.recover()
    high_water_marks = (
        facts.read().groupBy("subreddit").agg(F.max(id_number("id")).alias("mark"))
    )
    posts = join_summary(
        inputs.posts(SUBMISSION), high_water_marks, ["subreddit"], "left"
    )
    is_new = id_number("id") > coalesce("mark", lit(0))
    facts.append_all(to_fact_rows(posts.filter(is_new), SUBMISSION))
    return facts.read()


def upsert_submission_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each submission's latest state into the fact table, rewriting only days that change.

    Returns the table with each row's ``outcome``: ``inserted``, ``updated``, ``unchanged``, or
    ``kept`` for historical rows that are no longer in the lake.
    """
    inputs = Inputs(spark, data_dir)
    merge_keys = ["id", "subreddit"]
    facts = get_or_seed_facts(inputs, warehouse or Warehouse.scratch(spark))
    facts.recover()
    values = struct(
        *[column for column in facts.schema.names if column not in merge_keys]
    )
    stored = (
        facts.read()
        .groupBy(*merge_keys)
        .agg(count("*").alias("copies"), F.min(values).alias("stored"))
    )
    outcome = (
        when(col("copies").isNull(), "inserted")
        .when((col("copies") == 1) & (col("stored") == values), "unchanged")
        .otherwise("updated")
    )
    latest = to_fact_rows(inputs.posts(SUBMISSION), SUBMISSION)
    compared = materialize(
        latest.join(stored, merge_keys, "left").select(
            *latest.columns, outcome.alias("outcome")
        )
    )
    upsert(
        facts, compared.filter(col("outcome") != "unchanged"), merge_keys, facts.read()
    )
    merged = facts.read().join(
        compared.select(*merge_keys, "outcome"), merge_keys, "left"
    )
    return merged.select(*facts.schema.names, "outcome").fillna("kept", ["outcome"])
