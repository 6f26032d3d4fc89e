"""Streaming upserts that keep the latest record for each post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtally.modes import SUBMISSION, fields_schema
from threadtally.operators.captures import (
    WEEKLY_KEYS,
    to_fact_rows,
    explode_week_days,
    with_week,
)
from threadtally.operators.portions import portions, shared_among
from threadtally.operators.reuse import materialize
from threadtally.operators.term_counts import (
    DEFAULT_COUNT_CONFIG,
    TermCountConfig,
    daily_wordcounts,
)
from threadtally.sources.inputs import Inputs
from threadtally.sources.json_lines import (
    LINE_QUARANTINE_SCHEMA,
    POST_KEY,
    filter_valid,
    validate_lines,
    filter_invalid,
    to_common_schema,
)
from threadtally.sources.merges import (
    IdIndex,
    append_new,
    semi_join_on_keys,
    filter_newer_rows,
    read_matching_rows,
    upsert,
)
from threadtally.sources.warehouse import Warehouse
from threadtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

_LAKE_COLUMNS = {
    "subreddit": "STRING",
    "post_mode": "STRING",
    "id": "STRING",
    "week_start": "DATE",
    "post_text": "STRING",
    "author": "STRING",
    "created_utc": "BIGINT",
    "num_comments": "BIGINT",
    "total_awards_received": "BIGINT",
}
_FACTS_SCHEMA = (
    f"subreddit STRING, {fields_schema(SUBMISSION.fact_fields)}, retrieved_utc BIGINT,"
    " submission_date DATE"
)
_TITLES_SCHEMA = (
    "id STRING, retrieved_utc BIGINT, subreddit STRING, title STRING, author STRING,"
    " created_utc BIGINT, week_start DATE"
)


def stream_archive_to_lake(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest JSON lines of both modes as they arrive, keeping the latest valid record per post.

    Each invalid line is quarantined once.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    schema = ", ".join([*map(" ".join, _LAKE_COLUMNS.items()), "line_id BIGINT"])
    lake_table = warehouse.table(
        "live_lake", schema, ["post_mode", "week_start", "subreddit"], ["id"]
    )
    quarantine_table = warehouse.table(
        "live_quarantine", LINE_QUARANTINE_SCHEMA, ["file_week"]
    )
    index = IdIndex(warehouse, "live_lake_ids", lake_table, lake_table.read())

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated_df = materialize(validate_lines(batch_df))
        append_new(quarantine_table, filter_invalid(validated_df), ["line_id"])
        posts_df = with_week(to_common_schema(filter_valid(validated_df))).select(
            lake_table.schema.names
        )
        existing_df = semi_join_on_keys(index.near(posts_df), posts_df, POST_KEY)
        updates_df = materialize(
            filter_newer_rows(existing_df, posts_df, POST_KEY, "line_id")
        )
        index.record(updates_df)
        upsert(lake_table, updates_df, POST_KEY, existing_df)

    lines_df = read_stream(Inputs(spark, data_dir), "archive_lines", pace)
    run_stream(lines_df, merge_batch, warehouse, "live_lake", pace)
    return lake_table.read().select(*_LAKE_COLUMNS)


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert submissions into a date-partitioned fact table, ignoring stale late arrivals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    facts_table = warehouse.table(
        "live_facts", _FACTS_SCHEMA, ["submission_date"], ["id"]
    )
    index = IdIndex(warehouse, "live_facts_ids", facts_table, facts_table.read())

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = semi_join_on_keys(index.near(batch_df), batch_df, ["id"])
        updates_df = materialize(
            filter_newer_rows(existing_df, batch_df, ["id"], "retrieved_utc")
        )
        index.record(updates_df)
        upsert(facts_table, updates_df, ["id"], existing_df)

    captures_df = read_stream(Inputs(spark, data_dir), "lake_submissions", pace)
    facts_df = to_fact_rows(captures_df, SUBMISSION, "retrieved_utc")
    run_stream(facts_df, merge_batch, warehouse, "live_facts", pace)
    value_columns = ["title", "author", *SUBMISSION.counters]
    return facts_table.read().select(
        "id", "subreddit", *value_columns, "submission_date", "retrieved_utc"
    )


def stream_wordcount_by_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> DataFrame:
    """Incrementally update the daily title term counts as captures arrive.

    A single new title can add a term to its week's vocabulary or replace another title, so the
    weeks affected by a micro-batch are recomputed from a table of each post's latest title.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    titles_table = warehouse.table(
        "live_titles", _TITLES_SCHEMA, ["week_start"], ["id"]
    )
    index = IdIndex(warehouse, "live_titles_ids", titles_table, titles_table.read())
    counts_table = warehouse.wordcounts(SUBMISSION)
    lexicon = inputs.lexicon()

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = semi_join_on_keys(index.near(batch_df), batch_df, ["id"])
        updates_df = materialize(
            filter_newer_rows(existing_df, batch_df, ["id"], "retrieved_utc")
        )
        changed_df = updates_df.unionByName(
            existing_df.join(updates_df, "id", "left_semi")
        )
        affected_weeks_df = changed_df.select(*WEEKLY_KEYS).distinct()
        retained_df = read_matching_rows(
            titles_table, affected_weeks_df, WEEKLY_KEYS
        ).join(updates_df, "id", "left_anti")
        counts_df = daily_wordcounts(
            retained_df.unionByName(updates_df), SUBMISSION, lexicon, rules
        )
        # Upsert the titles last: once they are committed, a replayed batch finds no updates.
        counts_table.replace(
            explode_week_days(affected_weeks_df, SUBMISSION), counts_df, repeatable=True
        )
        index.record(updates_df)
        upsert(titles_table, updates_df, ["id"], existing_df)

    def merge_batch_in_chunks(batch_df: DataFrame, batch_id: int) -> None:
        with shared_among(batch_df.sparkSession, portions(batch_df, lit(1))):
            merge_batch(batch_df, batch_id)

    captures_df = with_week(read_stream(inputs, "lake_submissions", pace)).select(
        titles_table.schema.names
    )
    run_stream(captures_df, merge_batch_in_chunks, warehouse, "live_titles", pace)
    return counts_table.read()
