"""Test operators against brute-force results on code paths used only for large or skewed data."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_tuples,
)
from threadtally.modes import SUBMISSION
from threadtally.operators.connectivity import (
    connected_components,
    find_roots_and_depths,
)
from threadtally.operators.cooccurrence import SHORT_TEXT_WORDS, count_cooccurrences
from threadtally.operators.lexicon import Lexicon
from threadtally.operators.medians import build_median_histogram
from threadtally.operators.neighbours import find_nearest_words
from threadtally.operators.page_rank import page_rank
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.ranking import top_per_group, with_preceding_aggregates
from threadtally.operators.reuse import materialize
from threadtally.plans.wordcounts.stages import title_terms
from threadtally.sources.inputs import Inputs


def test_running_aggregates_span_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), n, rng.choice([None, *range(9)])) for n in range(300)
    ]
    aggregates = {"total": (F.sum, "value"), "peak": (F.max, "value")}
    df = create_df(spark, "key STRING, n INT, value INT", rows)

    expected = []
    for key, n, value in rows:
        preceding = [v for k, m, v in rows if k == key and m > n and v is not None]
        total = sum(preceding) if preceding else None
        expected.append((key, n, value, total, max(preceding, default=None)))
    assert_same_rows(
        collect_tuples(with_preceding_aggregates(df, ["key"], [desc("n")], aggregates)),
        expected,
    )


@pytest.mark.parametrize(
    "size", [3, 40, 1_200], ids=["directly", "in heats", "in slices"]
)
def test_returns_top_n_rows_per_group(spark, monkeypatch, size):
    monkeypatch.setattr("threadtally.operators.ranking.MAX_CANDIDATES_PER_TASK", 100)
    df = spark.range(3_000).withColumn("key", col("id") % 2)
    expected = [(n, n % 2, n // 2 + 1) for n in range(2 * size)]
    assert_same_rows(
        collect_tuples(top_per_group(df, ["key"], ["id"], size, "rank")), expected
    )


def test_medians_ignore_nulls(spark):
    groups = {
        "odd": [5, 1, 9],
        "even": [4, None, 1, 1, 8],
        "tied": [2, 2, 2, 7],
        "one": [3],
    }
    groups["far apart"] = [-9_000, None, -1, 4_096, 70_000]
    df = create_df(
        spark, "key STRING, value INT", [(k, v) for k in groups for v in groups[k]]
    )
    histogram_df = build_median_histogram(df, ["key"], "value")
    medians_df = histogram_df.groupBy("key").agg(
        F.max("lower_middle"), F.max("upper_middle")
    )
    non_null = {
        key: [v for v in values if v is not None] for key, values in groups.items()
    }
    expected = [
        (k, statistics.median_low(v), statistics.median_high(v))
        for k, v in non_null.items()
    ]
    assert_same_rows(collect_tuples(medians_df), expected)


def test_lexicon_above_broadcast_limit_returns_same_terms(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    lookup_dfs = inputs.table("lemma_forms"), inputs.table("stop_words")
    titles_df = inputs.posts(SUBMISSION).select("id", "title")
    stages_df = Lexicon(*lookup_dfs, max_broadcast_entries=3).with_stages(
        titles_df, "title"
    )
    assert_matches_sql(stages_df.drop("title"), title_terms, awkward_dir)


def test_cooccurrence_counts_all_pairs_in_long_texts(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(200)]
    texts = [rng.sample(words, size) for size in [3, 20, SHORT_TEXT_WORDS + 1, 90] * 3]
    texts += [texts[-1], []]
    doc_freq = Counter(word for text in texts for word in text)
    pair_counts = Counter(
        pair for text in texts for pair in itertools.combinations(sorted(text), 2)
    )
    expected = [
        ("s", a, b, n, doc_freq[a], doc_freq[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    df = create_df(
        spark, "subreddit STRING, words ARRAY<STRING>", [("s", text) for text in texts]
    )
    assert_same_rows(collect_tuples(count_cooccurrences(df, 3)), expected)


def test_page_rank_with_salted_hub_and_dangling_nodes(spark):
    rng, num_nodes = random.Random(3), 30
    weights = np.zeros((num_nodes, num_nodes), dtype=int)
    weights[0, 1:] = 1
    for _ in range(50):
        weights[rng.randrange(1, 20), rng.randrange(num_nodes)] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(8):
        scores = 0.15 / num_nodes + 0.85 * scores @ transitions

    rows = [(a, b, weights[a, b]) for a, b in np.argwhere(weights)]
    edges_df = create_df(spark, "source BIGINT, target BIGINT, weight BIGINT", rows)
    ranks_df = page_rank(edges_df, iterations=8, edges_per_salt=4).select(
        "node", "score"
    )
    assert_same_rows(collect_tuples(ranks_df), list(enumerate(scores.tolist())))


def test_page_rank_iteration_joins_one_row_per_node_without_sorting(
    spark, monkeypatch, capsys
):
    materialized = []

    def materialize_spy(df):
        df.explain()
        materialized.append((capsys.readouterr().out, materialize(df)))
        return materialized[-1][1]

    monkeypatch.setattr("threadtally.operators.page_rank.materialize", materialize_spy)
    edges = [(a, b, 1) for a, b in itertools.permutations(range(20), 2)]
    ranks_df = page_rank(
        create_df(spark, "source INT, target INT, weight BIGINT", edges), iterations=6
    )
    assert_same_rows(
        collect_tuples(ranks_df.select("node", "score")),
        [(n, 1 / 20) for n in range(20)],
    )
    (_, transitions_df), (iterations_plan, _) = materialized[-2:]
    assert transitions_df.count() == 21
    assert "Sort" not in iterations_plan and "Broadcast" not in iterations_plan


def test_computes_depths_for_long_chain_and_excludes_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(130)]
    cycles = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 204)]
    depths_df = find_roots_and_depths(
        create_df(spark, "id INT, parent INT", chain + cycles)
    )
    assert_same_rows(collect_tuples(depths_df), [(n, 0, n) for n in range(130)])


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(150)] + [(500, n) for n in range(501, 540)]
    labels_df = connected_components(create_df(spark, "a INT, b INT", edges))
    members_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(row[1] for row in members_df.collect()) == [
        list(range(151)),
        list(range(500, 540)),
    ]


def test_nearest_neighbours_match_brute_force_ranking(spark):
    dense_vectors = np.random.default_rng(4).normal(size=(300, 6))
    rows = [
        (str(n), list(range(6)), vector.tolist())
        for n, vector in enumerate(dense_vectors)
    ]
    vectors_df = create_df(
        spark, "word STRING, axes ARRAY<INT>, weights ARRAY<DOUBLE>", rows
    )
    unit_vectors = dense_vectors / np.linalg.norm(dense_vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)
    expected = [
        (str(n), rank, str(nearest[n, rank])) for n in range(300) for rank in (1, 2)
    ]
    assert_same_rows(
        collect_tuples(find_nearest_words(vectors_df, 6, 2).drop("similarity")),
        expected,
    )


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
