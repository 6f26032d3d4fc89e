"""Streaming queries match the batch result regardless of arrival order or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.support import (
    DAY,
    SUNDAY_UTC,
    assert_same_rows,
    make_comment,
    line,
    stopped_at,
    submission,
    collect_tuples,
    write_tables,
)
from threadtally.streaming import events, joins, latest_state, sliding_words
from threadtally.streaming.runner import TriggerConfig

STREAMING_TABLES = ["archive_lines", "lake_submissions", "lake_comments"]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
FINAL_SINK_BY_QUERY = {
    latest_state.stream_archive_to_lake: "live_lake",
    latest_state.stream_fact_upsert: "live_facts",
    latest_state.stream_wordcount_by_date: "live_titles",
    events.stream_hourly_activity: "hourly_activity",
    sliding_words.stream_sliding_word_counts: "comment_words",
    events.stream_author_sessions: "author_sessions",
    joins.stream_early_comments: "early_comments",
}


def test_late_comment_merges_sessions_across_midnight(spark, tmp_path, warehouse):
    midnight = SUNDAY_UTC + DAY
    start = midnight - 1_800
    end = midnight + 1_800
    after_gap = midnight + 3_601
    initial_comments = [
        make_comment("a", start),
        make_comment("c", end),
        make_comment("d", after_gap),
    ]
    data_dir = write_tables(tmp_path / "data", lake_comments=initial_comments)
    assert events.stream_author_sessions(spark, data_dir, warehouse).count() == 3

    write_tables(data_dir, lake_comments=[make_comment("b", midnight)])
    sessions = events.stream_author_sessions(spark, data_dir, warehouse)
    assert_same_rows(
        collect_tuples(sessions),
        [("ann", start, end, 3), ("ann", after_gap, after_gap, 1)],
    )


def test_replayed_batch_does_not_duplicate_quarantined_lines(
    spark, tmp_path, warehouse
):
    # The malformed lines are synthetic.
    data_dir = write_tables(
        tmp_path / "data", archive_lines=[line(1, "{"), line(2, "{}")]
    )
    with stopped_at("live_lake"):
        latest_state.stream_archive_to_lake(spark, data_dir, warehouse)
    latest_state.stream_archive_to_lake(spark, data_dir, warehouse)
    quarantine = spark.table(f"{warehouse.dataset}.live_quarantine").select(
        "line_id", "reason"
    )
    assert_same_rows(
        collect_tuples(quarantine), [(1, "not_an_object"), (2, "missing_key")]
    )


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data")
    trigger = TriggerConfig(poll_seconds=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            latest_state.stream_fact_upsert, spark, data_dir, warehouse, trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(data_dir, lake_submissions=[submission("a")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(future.result().select("id")) == [("a",)]
