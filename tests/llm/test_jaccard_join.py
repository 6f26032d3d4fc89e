"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tiny_batches,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_table, collect_tuples
from threadtally.llm import jaccard_join as joining
from threadtally.llm.jaccard_join import Tiling, jaccard_join, deduplicate_by_class
from threadtally.llm.minhash import (
    SimilarityConfig,
    near_consensus,
    prune_candidate_pairs,
    signature_matrix,
    signatures,
)
from threadtally.llm.queries import similar_documents

RESULT_COLUMNS = ["doc_id", "class_id", "n_links"]


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text, *_ in rows]
    link_counts = [0] * len(rows)
    classes = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_duplicate = rows[a][1] == rows[b][1] is not None
        if (
            is_duplicate
            or 5 * overlap
            >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            > 0
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = classes[a] | classes[b]
            for member in merged:
                classes[member] = merged
    class_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return [
        (row[0], class_id, count)
        for row, class_id, count in zip(rows, class_ids, link_counts)
    ]


def make_near_duplicate_texts():
    """Build a near-duplicate cluster, a chain with dissimilar ends, and texts sharing a passage."""
    rng = random.Random(0)
    base_words = generate_text(1, 100).split()
    chain_words = generate_text(2, 400).split()
    texts = []
    for _ in range(60):
        edit_positions = {rng.randrange(100) for _ in range(rng.randrange(4))}
        texts.append(
            " ".join(
                f"{w}x" if i in edit_positions else w for i, w in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, 20)}" for seed in range(10, 40)
    ]
    texts += ["two words", "Two \n words", "two", "words two"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def crowd(seed, size, most_edits):
    """Generate ``size`` variants of one text, each with 1 to ``most_edits`` words replaced."""
    rng, texts = random.Random(seed), []
    for variant_id in range(size):
        words = generate_text(seed, 150).split()
        for position in rng.sample(range(150), rng.randint(1, most_edits)):
            words[position] = f"edit{variant_id}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "tiling",
    [Tiling(), Tiling(5, 4, 2_000), Tiling(5, 4, 2_000, crowd=1)],
    ids=["whole", "tiled", "crowded"],
)
def test_links_and_classes_match_brute_force(spark, tiling):
    with tiny_batches(spark, 23):
        result = jaccard_join(
            create_documents_df(spark, make_near_duplicate_texts()), tiling=tiling
        ).select(RESULT_COLUMNS)
        assert_same_rows(
            collect_tuples(result), brute_force(make_near_duplicate_texts())
        )


def test_cliques_keep_links_to_duplicates_and_less_similar_texts(spark):
    texts = [*crowd(1, 150, most_edits=3), *crowd(2, 60, most_edits=1)]
    rows = [*enumerate(texts + texts[::7]), (3, texts[3]), (None, texts[-1])]
    result = jaccard_join(
        create_documents_df(spark, rows), tiling=Tiling(16, 16, crowd=8)
    ).select(RESULT_COLUMNS)
    assert_same_rows(collect_tuples(result), brute_force(rows))


def test_skips_pairwise_comparison_within_clique(spark, monkeypatch):
    original_in_tiles = joining._in_tiles
    row_counts = []

    def in_tiles_spy(*args):
        row_counts.append(original_in_tiles(*args).count())
        return original_in_tiles(*args)

    monkeypatch.setattr(joining, "_in_tiles", in_tiles_spy)
    result = jaccard_join(
        create_documents_df(spark, enumerate(crowd(3, 1_000, most_edits=1)))
    )
    assert_same_rows(
        collect_tuples(result.select(RESULT_COLUMNS)),
        [(n, 0, 999) for n in range(1_000)],
    )
    assert row_counts == [0]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(51, 60)), min_size=4, max_size=12)
)
def test_texts_near_consensus_are_pairwise_similar(spans):
    texts = [" ".join(generate_text(6, 60).split()[start:end]) for start, end in spans]
    near_mask = near_consensus(pa.array(texts), set(texts[:3]), SimilarityConfig())
    shingle_sets = [
        shingles(text) for text, is_near in zip(texts, near_mask) if is_near
    ]
    assert all(
        5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(shingle_sets, 2)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert_same_rows(
        collect_tuples(similar_documents(spark, sample_dir)), brute_force(rows)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(5, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    result = jaccard_join(create_documents_df(spark, rows)).select(RESULT_COLUMNS)
    assert sorted(collect_tuples(result)) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(1, 60) + " All rights reserved"),
        (21, generate_text(4, 119_000)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    classes = jaccard_join(docs)
    assert_same_rows(collect_tuples(classes.select(RESULT_COLUMNS)), brute_force(rows))
    deduped_df = deduplicate_by_class(docs, classes)
    assert deduped_df.columns == docs.columns
    expected = [1, 2, 3, None, 4, 4, -5, 6, 7, 8, 20]
    assert_same_rows(
        [row[:1] for row in deduped_df.collect()], [(doc_id,) for doc_id in expected]
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    config, texts = SimilarityConfig(), []
    for seed in range(200):
        words = generate_text(seed, 200).split()
        texts += [" ".join(words[shift : shift + 94]) for shift in (0, 10, 45)]
    minhashes = signature_matrix(signatures(pa.array(texts), config))
    left_idx = np.arange(0, len(texts), 3)
    assert (minhashes[left_idx] == minhashes[left_idx + 1]).mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert (
        len(
            prune_candidate_pairs(
                minhashes, left_idx, left_idx + 1, config.pruning_steps()
            )[0]
        )
        == 200
    )
    assert (
        len(
            prune_candidate_pairs(
                minhashes, left_idx, left_idx + 2, config.pruning_steps()
            )[0]
        )
        == 0
    )


@pytest.mark.parametrize("jaccard, bound", [(0.8, 1e-5), (0.85, 2e-8)])
def test_false_negative_probability_is_within_documented_bound(jaccard, bound):
    config = SimilarityConfig()
    lsh_miss_prob = (1 - jaccard**config.band_values) ** config.bands
    prune_prob = sum(
        math.comb(step.stop, m) * jaccard**m * (1 - jaccard) ** (step.stop - m)
        for step, min_matches in config.pruning_steps()
        for m in range(min_matches)
    )
    assert lsh_miss_prob + prune_prob < bound
