"""Scoped runs read and modify only the requested subreddits and weeks. All posts are synthetic."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SUNDAY_UTC,
    WEEK,
    make_api_post,
    assert_matches_sql,
    assert_same_rows,
    get_data_files,
    day,
    line,
    stopped_at,
    submission,
    collect_tuples,
    write_tables,
)
from threadtally.modes import SUBMISSION
from threadtally.operators.english import english_lexicon
from threadtally.operators.parallel import run_concurrently
from threadtally.plans.ingest.lake import captures_table, external_week_table
from threadtally.plans.loads.upkeep import delete_date_range, get_or_seed_tables
from threadtally.plans.quality.history import reconcile_wordcounts
from threadtally.plans.schedule.stated_weeks import rerun_stated_weeks
from threadtally.plans.schedule.weekly import backfill_weeks, weekly_run
from threadtally.plans.wordcounts.daily import (
    count_parquet,
    wordcount_by_date,
    wordcount_refresh,
)
from threadtally.plans.wordcounts.vocabularies import daily_count_vectors
from threadtally.sources.inputs import Inputs
from threadtally.sources.warehouse import Warehouse


def make_weekly_posts(word, week=0, subreddit="stocks"):
    """Build three submissions so that the word just meets the minimum document frequency."""
    created = SUNDAY_UTC + week * WEEK
    return [
        submission(f"{word}{n}", created, f"{word} {n}", subreddit=subreddit)
        for n in range(3)
    ]


@pytest.mark.parametrize("says_its_week", [True, False])
def test_late_post_does_not_overwrite_previous_week(
    spark, tmp_path, warehouse, says_its_week
):
    late_post = submission("late", SUNDAY_UTC + WEEK - 1, "late", file_week=day(7))
    count_words = partial(
        count_parquet, lexicon=english_lexicon(spark), warehouse=warehouse
    )
    for week, posts in enumerate(
        [make_weekly_posts("oil"), [*make_weekly_posts("gas", 1), late_post]]
    ):
        path = str(tmp_path / f"{week}.parquet")
        table = pa.Table.from_pylist(posts)
        pq.write_table(
            table if says_its_week else table.drop_columns("file_week"), path
        )
        counts = count_words(path, start="" if says_its_week else str(day(7 * week)))
    assert_same_rows(
        collect_tuples(counts),
        [("stocks", "oil", 3, day(0)), ("stocks", "gas", 3, day(7))],
    )
    quarantine = spark.table(f"{warehouse.dataset}.submission_count_strays")
    assert collect_tuples(quarantine) == [
        ("stocks", late_post["created_utc"], "late", day(7))
    ]
    if not says_its_week:
        with pytest.raises(ValueError, match="state which to count"):
            count_words(path)


@pytest.mark.parametrize("by_subreddit", [False, True])
def test_concurrent_runs_for_same_week_keep_all_subreddits(
    spark, tmp_path, warehouse, by_subreddit
):
    """Each run uses its own catalog entry to simulate separate applications."""
    warehouses = {
        name: Warehouse(
            spark, f"{warehouse.dataset}_{name}", warehouse.folder.uri, by_subreddit
        )
        for name in "xy"
    }
    for word in ["oil", "gas"]:
        posts = [
            post
            for name in warehouses
            for post in make_weekly_posts(word + name, subreddit=name)
        ]
        data_dir = write_tables(tmp_path / word, lake_submissions=posts)
        run = partial(rerun_stated_weeks, spark, data_dir)
        run_concurrently(
            spark,
            *[
                partial(run, warehouses[name], [f"{name}/{day(0)}"])
                for name in warehouses
            ],
        )

        facts = spark.read.parquet(f"{warehouse.folder.uri}/submission_facts")
        assert_same_rows(
            collect_tuples(facts.select("id")), [(post["id"],) for post in posts]
        )
        counts = spark.read.parquet(f"{warehouse.folder.uri}/submission_wordcounts")
        assert_same_rows(
            collect_tuples(counts.select("word")),
            [(word + name,) for name in warehouses],
        )


def test_subreddit_partitioning_avoids_rewriting_other_subreddits(
    spark, tmp_path, warehouse
):
    warehouse = Warehouse(spark, warehouse.dataset, by_subreddit=True)
    posts = make_weekly_posts("oil", subreddit="x") + make_weekly_posts(
        "gas", subreddit="y"
    )
    data_dir = write_tables(tmp_path / "data", lake_submissions=posts)
    rows_before = collect_tuples(wordcount_by_date(spark, data_dir, warehouse))
    files_before = get_data_files(warehouse.wordcounts(SUBMISSION))
    assert_same_rows(
        collect_tuples(wordcount_by_date(spark, data_dir, warehouse, ["x"])),
        rows_before,
    )
    (unchanged_file,) = files_before & get_data_files(warehouse.wordcounts(SUBMISSION))
    assert "subreddit=y" in unchanged_file


def test_interrupted_rerun_can_be_retried(spark, awkward_dir, warehouse):
    get_or_seed_tables(Inputs(spark, awkward_dir), warehouse)
    with stopped_at("submission_wordcounts"):
        rerun_stated_weeks(spark, awkward_dir, warehouse)
    retried = rerun_stated_weeks(spark, awkward_dir, warehouse)
    assert_matches_sql(retried, rerun_stated_weeks, awkward_dir)


def test_scoped_count_excludes_posts_moved_to_another_subreddit(spark, tmp_path):
    posts = (
        make_weekly_posts("oil")
        + make_weekly_posts("gas")
        + make_weekly_posts("tin", 1)
    )
    moved_post = posts[0] | {"subreddit": "bonds", "retrieved_utc": SUNDAY_UTC + WEEK}
    data_dir = write_tables(tmp_path, lake_submissions=[*posts, moved_post])
    counts = wordcount_by_date(
        spark, data_dir, subreddits=["stocks"], start=str(day(0))
    )
    assert collect_tuples(counts) == [("stocks", "gas", 3, day(0))]


def test_single_subreddit_delete_preserves_other_subreddits(spark, awkward_dir):
    all_rows = collect_tuples(
        delete_date_range(spark, awkward_dir, start="2001-01-01", end="2001-01-02")
    )
    expected = [
        row for row in all_rows if row[1] != "stocks" or not day(0) <= row[2] < day(7)
    ]
    assert len(expected) < len(all_rows)
    assert_same_rows(
        collect_tuples(delete_date_range(spark, awkward_dir, subreddits=["stocks"])),
        expected,
    )


def test_post_in_two_weeks_loads_into_both_and_run_returns_only_its_week(
    spark, tmp_path, warehouse
):
    lines = [
        line(
            10 * week + n,
            make_api_post(str(n), SUNDAY_UTC + week * WEEK, title=f"oil {n}"),
        )
        for week in range(2)
        for n in range(3)
    ]
    data_dir = write_tables(tmp_path / "data", archive_lines=lines)
    expected = [("stocks", "submission", day(n), 3, 1, 3) for n in (0, 7)]
    assert_same_rows(
        collect_tuples(backfill_weeks(spark, data_dir, warehouse)), expected
    )
    assert collect_tuples(weekly_run(spark, data_dir, warehouse)) == [
        ("stocks", day(7), "oil", 3, 3)
    ]


def test_repointing_external_table_rewrites_no_files(spark, sample_dir, warehouse):
    external_week_table(spark, sample_dir, warehouse)
    files_before = get_data_files(captures_table(warehouse, SUBMISSION))
    assert (
        external_week_table(spark, sample_dir, warehouse, weeks=[str(day(14))]).count()
        > 0
    )
    assert get_data_files(captures_table(warehouse, SUBMISSION)) == files_before


def test_week_is_cleared_when_vocabulary_becomes_empty(spark, tmp_path, warehouse):
    posts = make_weekly_posts("oil") + make_weekly_posts("gas", 1)
    data_dir = write_tables(tmp_path / "data", lake_submissions=posts)
    daily_count_vectors(spark, data_dir, warehouse)
    deleted_post = posts[0] | {"title": None, "retrieved_utc": SUNDAY_UTC + WEEK}
    daily_count_vectors(
        spark, write_tables(data_dir, lake_submissions=[deleted_post]), warehouse
    )
    for table in ["vocabularies", "submission_wordcounts"]:
        assert collect_tuples(
            spark.table(f"{warehouse.dataset}.{table}").select("word")
        ) == [("gas",)]


def test_reconciliation_report_matches_refresh_changes(spark, larger_sample_dir):
    def collect_counts_by_term(df):
        counts = {}
        for row in df.collect():
            key = row.subreddit, row.submission_date, row.word
            counts.setdefault(key, []).append(row.wordcount)
        return counts

    before = collect_counts_by_term(
        Inputs(spark, larger_sample_dir).table("stored_wordcounts")
    )
    after = collect_counts_by_term(wordcount_refresh(spark, larger_sample_dir))
    actual_changes = Counter(
        (
            *key[:2],
            (
                "missing"
                if key not in before
                else "extra" if key not in after else "wrong"
            ),
        )
        for key in before | after
        if sorted(before.get(key, [])) != sorted(after.get(key, []))
    )
    reported_changes = {
        (row.subreddit, row.submission_date, kind): row[f"{kind}_terms"]
        for row in reconcile_wordcounts(spark, larger_sample_dir).collect()
        for kind in ("missing", "extra", "wrong")
    }
    assert actual_changes and actual_changes == Counter(reported_changes)
