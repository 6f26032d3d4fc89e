"""Steps that expand rows scale their task count with output size without changing results."""

import random
import re
import time
import uuid
from contextlib import ExitStack

import pytest

from tests.support import (
    HOUR,
    SUNDAY_UTC,
    make_comment,
    make_wordcount_rows,
    submission,
    write_tables,
)
from threadtally.operators.portions import shared_among
from threadtally.plans.graphs import words
from threadtally.plans.quality import history
from threadtally.plans.wordcounts import daily, phrases, vocabularies
from threadtally.streaming import latest_state, sliding_words

QUERIES = [
    vocabularies.daily_term_bag,
    vocabularies.daily_count_vectors,
    history.reconcile_wordcounts,
    daily.union_daily_counts,
    vocabularies.weekly_vocabulary,
    daily.wordcount_by_date,
    daily.wordcount_refresh,
    vocabularies.daily_term_counts,
    latest_state.stream_wordcount_by_date,
    words.word_clusters,
    phrases.word_cooccurrence,
    sliding_words.stream_sliding_word_counts,
    daily.comment_wordcount_by_date,
]
# For each query, one column from every materialized step whose row count grows with the input.
EXPANDING_STEPS = {
    vocabularies.daily_count_vectors: ["title", "term_index"],
    history.reconcile_wordcounts: ["title", "day_counts"],
    daily.union_daily_counts: ["title", "body", "day_counts"],
    vocabularies.weekly_vocabulary: ["title", "occurrences", "term_index"],
    daily.wordcount_by_date: ["title", "day_counts"],
    daily.wordcount_refresh: ["title", "day_counts"],
    vocabularies.daily_term_counts: ["title", "wordcount"],
    vocabularies.daily_term_bag: ["title", "wordcount"],
    vocabularies.previous_vocabulary_coverage: ["title", "occurrences"],
    latest_state.stream_wordcount_by_date: ["retrieved_utc", "title", "day_counts"],
    phrases.word_cooccurrence: ["words", "word_a"],
    daily.comment_wordcount_by_date: ["body", "day_counts"],
    phrases.comment_trigram_counts: ["body"],
}


@pytest.fixture(scope="module")
def busy_week_dir(tmp_path_factory):
    """Synthetic posts for one subreddit and week that yield over 6,000 terms, pairs or windows."""
    rng = random.Random(5)
    submissions = []
    comments = []
    vocab = [f"share{first}{second}" for first in "abcdef" for second in "abcdefg"]
    for n in range(400):
        text = " ".join(rng.sample(vocab, 8))
        created = SUNDAY_UTC + n % 50 * HOUR
        submissions.append(submission(f"s{n}", created, text if n else None))
        comments.append(make_comment(f"c{n}", created, text if n else None))
    return write_tables(
        tmp_path_factory.mktemp("busy week"),
        lake_submissions=submissions,
        lake_comments=comments,
        stored_wordcounts=make_wordcount_rows(shareaa={0: 1, 9: 2}),
    )


def next_job_id(spark):
    """Run a marker job and return its ID once the status tracker has caught up to it."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1, numPartitions=1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    for _ in range(600):
        if job_ids := sc.statusTracker().getJobIdsForGroup(job_group):
            return job_ids[0]
        time.sleep(0.05)
    raise TimeoutError("The job's status never arrived")


@pytest.fixture
def large_week_dir(spark, tmp_path, monkeypatch):
    """Synthetic posts for one subreddit and week, mocked to need 16 more tasks than cores."""
    num_tasks = spark.sparkContext.defaultParallelism + 16
    vocab = [f"x{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    posts = [
        (
            f"p{n}",
            SUNDAY_UTC + n % 7 * 24 * HOUR,
            f"{vocab[n % 60]} {vocab[n % 60 + 1]} {n}",
        )
        for n in range(400)
    ]

    def fake_file_size(_spark, uri):
        return (num_tasks if "/lake_" in uri else 1) * (8 << 20)

    monkeypatch.setattr("threadtally.operators.portions.file_size", fake_file_size)
    monkeypatch.setattr(
        "threadtally.operators.portions.ROWS_PER_TASK", len(posts) / num_tasks
    )
    return write_tables(
        tmp_path,
        lake_submissions=[
            submission(*post) for post in [*posts, ("null", SUNDAY_UTC, None)] * 2
        ],
        lake_comments=[
            make_comment(*post) for post in [*posts, ("null", SUNDAY_UTC, None)] * 2
        ],
        stored_wordcounts=make_wordcount_rows(xaa={0: 1, 9: 2}),
    )


def test_conf_is_restored_after_overlapping_or_failing_contexts(spark):
    original_conf = spark.conf.getAll
    num_tasks = spark.sparkContext.defaultParallelism + 1

    def count_shuffle_partitions():
        return spark.range(9).selectExpr("id % 2").distinct().rdd.getNumPartitions()

    with pytest.raises(KeyError), ExitStack() as outer_stack:
        outer_stack.enter_context(shared_among(spark, num_tasks + 1))
        with shared_among(spark, num_tasks):
            assert count_shuffle_partitions() == num_tasks + 1
            outer_stack.close()
            assert count_shuffle_partitions() == num_tasks
            raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query", [history.reconcile_wordcounts, daily.union_daily_counts]
)
def test_daily_count_shuffle_scales_with_input_size(
    spark, large_week_dir, capsys, query
):
    query(spark, large_week_dir).explain()
    (tasks,) = re.findall(
        r"Exchange hashpartitioning\(.*word#\d+, (\d+)", capsys.readouterr().out
    )
    assert int(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
