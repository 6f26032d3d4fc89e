"""Tests for detecting and removing synthetic benchmark passages in documents."""

import pytest

from tests.llm.support import (
    assert_no_python_or_cross_join,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm import decontamination
from threadtally.llm.decontamination import (
    find_contamination,
    remove_documents,
    remove_spans,
)
from threadtally.llm.queries import SCHEMAS

BENCHMARK_ITEMS = [
    (10, "a b c d e f g h i j k l"),
    (9, "c d e f g h i j k l"),
    (2, "Été ok"),
    (3, "?!"),
]
ROWS = [
    (1, "(x) A, b c-d e_f g\nh i J k l! y Été OK."),
    (2, "a b c d e f g h i x j k l"),
    (3, "été ok"),
    (4, "a b c d e f g h i j"),
    (4, "a b c d e f g h i j"),
    (None, None),
]
EXPECTED_FINDINGS = [
    (1, 16, 14, [(2, 13), (15, 16)], ["10", "2", "9"]),
    (1, 13, 0, [], []),
    (1, 2, 0, [], []),
    (2, 10, 10, [(1, 10)], ["10"]),
    (1, 0, 0, [], []),
]


@pytest.fixture
def benchmark(spark):
    return create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS * 2)


def collect_findings(findings):
    return collect_tuples(findings.orderBy("key").drop("key"))


@pytest.mark.parametrize(
    "limit", [1 << 20, 512, 0], ids=["broadcast", "sieved", "one slot"]
)
def test_merges_matches_into_spans(spark, benchmark, limit):
    findings = find_contamination(
        create_documents_df(spark, ROWS), benchmark, max_broadcast_bytes=limit
    )
    assert_no_python_or_cross_join(findings)
    assert collect_findings(findings) == EXPECTED_FINDINGS


def test_large_benchmark_prefilter_keeps_matches_and_drops_most_clean_windows(
    spark, monkeypatch
):
    prefilter = decontamination._sieved
    candidate_dfs = []

    def prefilter_spy(*args):
        candidate_dfs.append(prefilter(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_sieved", prefilter_spy)
    benchmark = create_df(spark, SCHEMAS["benchmark"], [(1, generate_text(1, 2_000))])
    docs = create_documents_df(
        spark, [(1, generate_text(1, 2_000)), (2, generate_text(2, 10_000))]
    )
    findings = find_contamination(docs, benchmark, max_broadcast_bytes=64_000)
    assert collect_findings(findings) == [
        (1, 2_000, 2_000, [(1, 2_000)], ["1"]),
        (1, 10_000, 0, [], []),
    ]
    assert candidate_dfs[0].filter("key.id = 2").count() < 100


def test_hash_collisions_do_not_cause_false_matches(spark, benchmark, monkeypatch):
    hash_fn = decontamination.F.xxhash64
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda words: hash_fn(words) % 2
    )
    assert (
        collect_findings(
            find_contamination(create_documents_df(spark, ROWS), benchmark)
        )
        == EXPECTED_FINDINGS
    )


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    docs = with_conflicting_columns(create_documents_df(spark, ROWS))
    findings = find_contamination(docs, benchmark)
    redacted_df = remove_spans(docs, findings)
    filtered_df = remove_documents(docs, findings)
    assert redacted_df.columns == filtered_df.columns == docs.columns
    clean_rows = [ROWS[1], ROWS[2], ROWS[5]]
    assert_same_rows(collect_tuples(filtered_df.select("doc_id", "text")), clean_rows)
    redacted_rows = [(1, "(x) y "), (4, ""), (4, "")]
    assert_same_rows(
        collect_tuples(redacted_df.select("doc_id", "text")), clean_rows + redacted_rows
    )


def test_finds_match_at_end_of_long_text(spark):
    benchmark = create_df(
        spark, SCHEMAS["benchmark"], [(1, generate_text(4, 120_000)[-60:])]
    )
    findings = find_contamination(
        create_documents_df(spark, make_edge_case_rows()), benchmark
    ).filter("n_hit > 0")
    assert collect_tuples(findings.select("key.id", "spans")) == [
        (6, [(119_991, 120_000)])
    ]


def test_empty_benchmark_removes_nothing(spark, benchmark):
    docs = create_documents_df(spark, ROWS)
    filtered_df = remove_documents(docs, find_contamination(docs, benchmark.limit(0)))
    assert_same_rows(collect_tuples(filtered_df), collect_tuples(docs))
