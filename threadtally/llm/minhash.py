"""MinHash signatures of word shingles, Bayesian candidate pruning and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from threadtally.llm.batches import TokenizedTexts, factorize_rows, run_starts

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH search parameters.

    Two texts are similar if the Jaccard index of their shingle sets is at least ``threshold``. A
    shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and lowercased. A
    shorter text forms a single shingle, and a text without words matches only its exact duplicates.

    A pair is a candidate if its signatures match in any of the ``bands`` bands of ``band_values``
    values each. With the defaults, the false negative rate from banding and pruning is below 1 in
    100,000 for a pair exactly at the threshold, and below 1 in 50 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1: {self.threshold}"
            )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` values for a pair to survive pruning.

        With a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for the
        similarity, so P(similarity >= t) = P(Binomial(n + 1, t) <= m).
        """
        trials, threshold = n_compared + 1, self.ratio
        posterior = accumulate(
            math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
            for m in range(trials)
        )
        return next(
            (m for m, p in enumerate(posterior) if p >= self.tolerance), n_compared
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return each pruning step's signature slice and minimum cumulative match count."""
        starts = range(0, self.n_values, self.values_per_step)
        steps = [
            slice(start, min(start + self.values_per_step, self.n_values))
            for start in starts
        ]
        return [(step, self.least_matches(step.stop)) for step in steps]


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return each text's MinHash values, XOR-folded to 16 bits, or null if it has no words."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    vocabulary = [*words.vocabulary.cast(pa.binary()).to_pylist(), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    columns, text_idx = words.windows(similarity.shingle_words)
    hashes = np.zeros(len(text_idx), np.uint64)
    for column in columns:
        hashes = (hashes ^ word_hashes[column]) * _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    shingles = hashes.astype(np.uint32)

    has_words = words.counts > 0
    starts = run_starts(np.bincount(text_idx, minlength=len(texts)))[has_words]
    hash_params = np.random.PCG64(similarity.seed).random_raw(similarity.n_values)
    minhashes = np.empty((len(starts), similarity.n_values), np.uint32)
    permuted = np.empty_like(shingles)
    for i, (factor, mask) in enumerate(hash_params.view(np.uint32).reshape(-1, 2)):
        np.multiply(
            np.bitwise_xor(shingles, mask, out=permuted), factor | 1, out=permuted
        )
        minhashes[:, i] = np.minimum.reduceat(permuted, starts)
    folded = iter((minhashes ^ minhashes >> 16).astype("<u2"))
    return pa.array(
        [next(folded).tobytes() if nonempty else None for nonempty in has_words],
        pa.binary(),
    )


def signature_matrix(packed: pa.Array) -> np.ndarray:
    """Unpack binary signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(packed.to_pylist()), "<u2").reshape(len(packed), -1)


def prune_candidate_pairs(
    minhashes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that may still reach the threshold. Most others fail the first step."""
    matches = np.zeros(len(left), np.int32)
    for step, min_matches in steps:
        step_values = minhashes[:, step]
        matches += np.count_nonzero(step_values[left] == step_values[right], axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def similar_pairs(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return a boolean similarity matrix for non-blank texts, comparing words rather than hashes."""
    n_texts = len(texts)
    shingle_ids, text_idx = _shingle_sets(texts, similarity)
    set_sizes = np.bincount(text_idx, minlength=n_texts)

    # Shingles that occur in only one text or in every text need no incidence matrix column.
    doc_freq = np.bincount(shingle_ids)
    is_informative = (doc_freq > 1) & (doc_freq < n_texts)
    col_idx = (np.cumsum(is_informative) - 1)[shingle_ids[is_informative[shingle_ids]]]
    text_idx = text_idx[is_informative[shingle_ids]]
    overlap = np.full(
        (n_texts, n_texts), np.count_nonzero(doc_freq == n_texts), np.int64
    )
    chunk_width = _MATRIX_CELLS // n_texts
    for start in range(0, np.count_nonzero(is_informative), chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros((n_texts, col_idx[chunk][-1] - start + 1), np.float32)
        incidence[text_idx[chunk], col_idx[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)

    np.fill_diagonal(overlap, 0)
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return (
        overlap * denominator >= (set_sizes[:, None] + set_sizes - overlap) * numerator
    )


def near_consensus(
    texts: pa.Array, references: Collection[str], similarity: SimilarityConfig
) -> np.ndarray:
    """Flag the texts close enough to the consensus shingle set to be provably pairwise similar.

    The consensus is the p shingles found in a majority of ``references``. If a text is missing m
    of them and has e extra, two texts have an intersection of at least p - m - m' and a union of
    at most p + e + e'. Their similarity reaches t if 2 (m + t e) <= (1 - t) p holds for both.
    """
    all_texts = pa.concat_arrays([pa.array(list(references), texts.type), texts])
    shingle_ids, text_idx = _shingle_sets(all_texts, similarity)
    in_consensus = 2 * np.bincount(shingle_ids, text_idx < len(references)) > len(
        references
    )
    n_consensus = np.count_nonzero(in_consensus)
    n_missing = n_consensus - np.bincount(
        text_idx[in_consensus[shingle_ids]], minlength=len(all_texts)
    )
    n_extra = np.bincount(
        text_idx[~in_consensus[shingle_ids]], minlength=len(all_texts)
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return (
        2 * (denominator * n_missing + numerator * n_extra)
        <= (denominator - numerator) * n_consensus
    )[len(references) :]


def _shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs, sorted by shingle id."""
    columns, text_idx = TokenizedTexts(pc.utf8_lower(texts)).windows(
        similarity.shingle_words
    )
    encoded_pairs = np.sort(
        factorize_rows(*columns).astype(np.int64) * len(texts) + text_idx
    )
    return np.divmod(encoded_pairs[np.diff(encoded_pairs, prepend=-1) > 0], len(texts))
