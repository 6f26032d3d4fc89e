"""Test that balanced sampling preserves totals and inclusion probabilities and meets source targets."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm import mixing
from threadtally.llm.cube import run_flight_phase, run_landing_phase
from threadtally.llm.queries import source_mix, plan_standard_mix


@pytest.mark.parametrize("sizes", [[7] * 50, [0] * 50, [*range(49), 10**6]])
def test_flight_phase_preserves_count_and_size_totals(sizes):
    balancing_vars = np.column_stack([np.ones(50), sizes])
    probs = run_flight_phase(
        np.full(50, 0.3), balancing_vars, 2, np.random.default_rng(0)
    )
    assert probs @ balancing_vars == pytest.approx(0.3 * balancing_vars.sum(axis=0))
    assert np.count_nonzero(probs % 1) <= 2
    assert set(run_landing_phase(probs, balancing_vars)) == {0, 1}


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(0)
    initial_probs = rng.random(30)
    balancing_vars = np.column_stack([np.ones(30), rng.integers(1, 900, 30)])
    trials = [
        run_flight_phase(initial_probs, balancing_vars, 2, rng) for _ in range(1_500)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(initial_probs, abs=0.045)


@pytest.mark.parametrize(
    "share, expected",
    [
        (1.5, [20, 1_445, 200, 0, 0]),
        (0.03, [16.65, 5.55, 11.1, 0, 0]),
        (9, [20, 2_000, 200, 0, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, expected):
    rows = [("a", 10, 3), ("b", 1_000, 1), ("c", 100, 2), ("d", 0, None), (None, 0, 3)]
    sources = create_df(spark, "source STRING, source_size BIGINT, weight INT", rows)
    targets = mixing.source_targets(sources, share, 2).orderBy(asc_nulls_last("source"))
    assert [row.target for row in targets.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("longest", [150, 40_000], ids=["even", "outsized"])
def test_large_source_meets_target_regardless_of_partitioning(spark, longest):
    """When one document contains most of a source's words, only the word count can be balanced."""
    rng = random.Random(0)
    lengths = [min(int(rng.paretovariate(1.2) * 20), longest) for _ in range(1_500)]
    rows = [(n, "w " * length, "ab"[n % 9 == 0]) for n, length in enumerate(lengths)]
    sizes = mixing.document_sizes(create_documents_df(spark, rows))
    targets = mixing.source_sizes(sizes).withColumn("target", col("source_size") * 1.3)
    plan = mixing.plan_mix(sizes, targets, batch_size=80)
    for _, source in sizes.join(plan, "key").toPandas().groupby("source"):
        assert set(source.copies) == {1, 2}
        assert source.copies @ source["size"] == pytest.approx(
            source.target.max(), rel=0.01
        )
        assert longest > 150 or source.copies.sum() == pytest.approx(
            1.3 * len(source), abs=2
        )
    repartitioned_plan = mixing.plan_mix(sizes.repartition(5), targets, batch_size=80)
    assert_same_rows(collect_tuples(repartitioned_plan), collect_tuples(plan))


def test_sample_sources_meet_targets_within_tolerance(spark, larger_sample_dir):
    mix = source_mix(spark, larger_sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert (mix.taken <= 2 * mix["size"]).all()
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.01)
    target_per_weight = (sources.target / np.resize([3, 1, 2], 20))[
        sources.target < 2 * sources["size"]
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())


def test_replicates_edge_case_rows_according_to_plan(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    sizes = mixing.document_sizes(docs)
    expected = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert_same_rows(collect_tuples(sizes.drop("key")), expected)
    plan = plan_standard_mix(sizes)
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == [*docs.columns, "copy"]
    plan_rows = sizes.join(plan, "key").collect()
    expected_copies = [
        (row.doc_id, row.source, n + 1) for row in plan_rows for n in range(row.copies)
    ]
    assert_same_rows(
        collect_tuples(mixed_df.select("doc_id", "source", "copy")), expected_copies
    )
    assert all(row.copies == 0 for row in plan_rows if row.source is None)
