"""Loads and scheduled runs are idempotent across reruns and interruptions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_files,
    day,
    stopped_at,
    submission,
    collect_tuples,
    write_tables,
)
from threadtally.modes import SUBMISSION
from threadtally.operators.parallel import run_concurrently
from threadtally.plans.ingest.lake import captures_table
from threadtally.plans.loads.deletions import purge_deleted_content
from threadtally.plans.loads.facts import (
    append_new_facts,
    load_comment_facts,
    load_submission_facts,
    upsert_submission_facts,
)
from threadtally.plans.loads.upkeep import (
    delete_date_range,
    repair_stored_wordcounts,
    get_or_seed_tables,
    get_or_seed_wordcounts,
)
from threadtally.plans.schedule.resume import resume_unfinished_weeks
from threadtally.plans.schedule.weekly import backfill_weeks, weekly_run
from threadtally.plans.wordcounts.daily import wordcount_by_date
from threadtally.sources.inputs import Inputs
from threadtally.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    "load", [load_submission_facts, load_comment_facts, append_new_facts]
)
def test_load_is_idempotent(spark, awkward_dir, warehouse, load):
    load(spark, awkward_dir, warehouse)
    assert_matches_sql(load(spark, awkward_dir, warehouse), load, awkward_dir)


def test_initial_load_does_not_require_existing_table(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([submission("a")]), tmp_path / "lake_submissions.parquet"
    )
    facts = load_submission_facts(spark, str(tmp_path))
    assert collect_tuples(facts) == [("stocks", "a", "stock", "ann", 0, 0, day(0))]


def test_repeated_upsert_rewrites_no_files(spark, awkward_dir, warehouse):
    upsert_submission_facts(spark, awkward_dir, warehouse)
    files_before = get_data_files(warehouse.facts(SUBMISSION))
    rerun_result = upsert_submission_facts(spark, awkward_dir, warehouse)
    assert {row.outcome for row in rerun_result.collect()} == {"unchanged", "kept"}
    assert get_data_files(warehouse.facts(SUBMISSION)) == files_before


def test_repeated_delete_preserves_files_in_other_partitions(
    spark, awkward_dir, warehouse
):
    facts, _ = get_or_seed_tables(Inputs(spark, awkward_dir), warehouse)
    week_prefixes = tuple(f"submission_date={day(offset)}" for offset in range(7))
    other_files = {
        path for path in get_data_files(facts) if not path.startswith(week_prefixes)
    }
    delete_date_range(spark, awkward_dir, warehouse)
    remaining = delete_date_range(spark, awkward_dir, warehouse)
    assert_matches_sql(remaining, delete_date_range, awkward_dir)
    assert other_files <= get_data_files(facts)


def test_repair_rewrites_only_partitions_with_duplicate_keys(
    spark, tmp_path, warehouse
):
    rows = [
        {
            "subreddit": "stocks",
            "submission_date": day(offset),
            "word": word,
            "wordcount": count,
        }
        for offset, word, count in [(0, "a", 2), (0, "a", 5), (0, "b", 1), (1, "a", 3)]
    ]
    data_dir = write_tables(tmp_path / "data", stored_wordcounts=rows)
    table = get_or_seed_wordcounts(Inputs(spark, data_dir), warehouse)
    files_before = get_data_files(table)
    with stopped_at("submission_wordcounts"):
        repair_stored_wordcounts(spark, data_dir, warehouse)
    repaired = repair_stored_wordcounts(spark, data_dir, warehouse).drop("copies")
    assert_same_rows(
        collect_tuples(repaired), [tuple(row.values()) for row in rows[1:]]
    )
    assert files_before & get_data_files(table) == {
        path for path in files_before if str(day(1)) in path
    }


def test_retried_purge_removes_all_deleted_content(spark, tmp_path, warehouse):
    captures = [submission("a", author="gone"), submission("b", subreddit="bonds")]
    captures.append(captures[0] | {"author": "[deleted]", "retrieved_utc": 2**31})
    data_dir = write_tables(tmp_path / "data", lake_submissions=captures)
    lake = captures_table(warehouse, SUBMISSION)
    lake.seed(Inputs(spark, data_dir).captures(SUBMISSION))
    files_before = get_data_files(lake)
    with stopped_at("submission_captures"):
        purge_deleted_content(spark, data_dir, warehouse)
    purge_deleted_content(spark, data_dir, warehouse)
    assert files_before & get_data_files(lake) == {
        path for path in files_before if "bonds" in path
    }
    authors = spark.read.parquet(lake.folder.uri).select("author")
    assert sorted(collect_tuples(authors)) == [("[deleted]",), ("[deleted]",), ("ann",)]


def test_weekly_run_can_be_retried_after_failure_at_each_stage(
    spark, awkward_dir, warehouse
):
    for table in ["submission_lake", "submission_facts", "submission_wordcounts"]:
        with stopped_at(table):
            weekly_run(spark, awkward_dir, warehouse)
    assert_matches_sql(
        weekly_run(spark, awkward_dir, warehouse), weekly_run, awkward_dir
    )
    external_table = spark.table(f"{warehouse.dataset}.submission_week_20220313")
    assert external_table.count() == warehouse.facts(SUBMISSION).read().count()


def test_single_subreddit_run_preserves_other_subreddits(
    spark, awkward_dir, empty_dir, warehouse
):
    weekly_run(spark, awkward_dir, warehouse)
    tables = [warehouse.facts(SUBMISSION), warehouse.wordcounts(SUBMISSION)]
    other_rows = [
        collect_tuples(table.read().filter("subreddit != 'stocks'")) for table in tables
    ]
    assert all(other_rows)
    assert weekly_run(spark, empty_dir, warehouse, ["stocks"]).isEmpty()
    for table, expected in zip(tables, other_rows):
        assert_same_rows(collect_tuples(table.read()), expected)


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir"])
def test_backfill_matches_concurrent_weekly_runs(spark, request, data, warehouse):
    """The edge-case data includes archive lines that place the same post in two weeks."""
    data_dir = request.getfixturevalue(data)
    weekly_warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: backfill_weeks(spark, data_dir, warehouse, "2022-03-06", "2022-03-20"),
        lambda: weekly_run(
            spark, data_dir, weekly_warehouse, start="2022-03-13", end="2022-03-20"
        ),
        lambda: weekly_run(
            spark, data_dir, weekly_warehouse, start="2022-03-06", end="2022-03-13"
        ),
    )
    for get_table in (Warehouse.lake, Warehouse.facts, Warehouse.wordcounts):
        assert_same_rows(
            *(
                collect_tuples(get_table(wh, SUBMISSION).read())
                for wh in (warehouse, weekly_warehouse)
            )
        )


def test_week_is_complete_only_after_both_writes(spark, awkward_dir, warehouse):
    get_or_seed_tables(Inputs(spark, awkward_dir), warehouse)
    with stopped_at("submission_wordcounts"):
        resume_unfinished_weeks(spark, awkward_dir, warehouse)
    resumed = resume_unfinished_weeks(spark, awkward_dir, warehouse)
    assert_matches_sql(resumed, resume_unfinished_weeks, awkward_dir)

    counts = warehouse.wordcounts(SUBMISSION)
    week_filter = "submission_date BETWEEN '2022-03-06' AND '2022-03-12'"
    expected = wordcount_by_date(spark, awkward_dir).filter(week_filter)
    assert_same_rows(
        collect_tuples(counts.read().filter(week_filter)), collect_tuples(expected)
    )

    files_before = get_data_files(counts)
    assert (
        resume_unfinished_weeks(spark, awkward_dir, warehouse)
        .filter("redone")
        .isEmpty()
    )
    assert get_data_files(counts) == files_before
