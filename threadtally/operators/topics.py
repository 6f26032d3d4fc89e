"""Latent Dirichlet allocation by variational Bayes (Hoffman, Blei and Bach, 2010).

Each pass is one Spark job: tasks compute expected topic-term counts for their documents, and a
shuffle sums them by feature. The updates match Spark ML's online optimizer, but that runs the
E-step one document at a time, which is nearly all overhead for short documents. Here it is
vectorized over thousands of documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEARNING_OFFSET, _LEARNING_DECAY = 0.1, 0.51
_TOLERANCE = 1e-3
_ENTRIES_PER_CHUNK = 1_500_000
# Prevents underflow: the product of two factors this small is still a normal float32.
_MIN_EXPONENT = -34.0
# Sentinel feature index that accumulates the documents' log topic weights.
_TEXT_STATS_INDEX = -1


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model: topic-feature ``affinities`` and the document-topic ``prior``."""

    affinities: np.ndarray
    prior: np.ndarray

    def with_weights(self, docs: DataFrame) -> DataFrame:
        """Add each document's topic distribution as ``weights``. Empty documents get the prior."""
        schema = docs.withColumn("weights", lit(None).cast("array<double>")).schema
        return docs.mapInArrow(
            partial(_infer_topic_weights, self.affinities, self.prior), schema
        )


def fit_topics(
    docs: DataFrame,
    topics: int,
    features: int,
    passes: int,
    term_prior: float,
    seed: int,
) -> TopicModel:
    """Fit an LDA model to sparse term counts, given as feature ``indices`` and ``values``.

    At least one document must be non-empty. Every pass scans ``docs``, so it should be persisted.
    Only the model is collected to the driver, and its size is ``topics`` times ``features``
    regardless of corpus size.
    """
    docs = docs.select("indices", "values").filter(size("indices") > 0)
    doc_count = docs.count()
    names = [f"topic_{n}" for n in range(topics)]
    schema = ", ".join(["feature BIGINT", *[f"{name} DOUBLE" for name in names]])
    lambda_ = np.random.default_rng(seed).gamma(100, 1 / 100, (topics, features))
    prior = np.full(topics, 1 / topics)
    for iteration in range(1, passes + 1):
        totals = (
            docs.mapInArrow(
                partial(
                    _compute_expected_counts, _compute_affinities(lambda_), prior, names
                ),
                schema,
            )
            .groupBy("feature")
            .agg(*[F.sum(name).alias(name) for name in names])
            .toArrow()
        )
        stats = np.zeros((topics, features + 1))
        stats[:, totals["feature"].to_numpy()] = [
            totals[name].to_numpy() for name in names
        ]
        learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        lambda_ += learning_rate * (stats[:, :features] + term_prior - lambda_)
        prior = _update_prior(
            prior, stats[:, _TEXT_STATS_INDEX] / doc_count, learning_rate
        )
    return TopicModel(_compute_affinities(lambda_), prior)


def _compute_affinities(lambda_: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log beta])``, scaled to a max of 1 per feature as only ratios matter."""
    log_beta = _digamma(lambda_) - _digamma(lambda_.sum(axis=1, keepdims=True))
    return np.exp(np.maximum(log_beta - log_beta.max(axis=0), _MIN_EXPONENT)).astype(
        np.float32
    )


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, step_size: float
) -> np.ndarray:
    """Take a Newton step fitting the prior to the mean log topic weights, if it stays positive."""
    if len(prior) == 1:
        return prior
    grad = _digamma(prior.sum()) - _digamma(prior) + mean_log_theta
    hess_diag = -_trigamma(prior)
    shift = (grad / hess_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hess_diag).sum()
    )
    updated_prior = prior - step_size * (grad - shift) / hess_diag
    return updated_prior if (updated_prior > 0).all() else prior


def _compute_expected_counts(
    affinities: np.ndarray,
    prior: np.ndarray,
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the expected count of each feature per topic for one partition."""
    stats = np.zeros((len(prior), affinities.shape[1] + 1))
    for chunk in _coalesce_batches(batches):
        for _, indices, counts in _bucket_by_length(chunk):
            term_weights = affinities.take(indices, axis=1)
            gamma = _run_e_step(term_weights, counts, prior)
            log_theta = _digamma(gamma) - _digamma(gamma.sum(axis=0))
            stats[:, _TEXT_STATS_INDEX] += log_theta.sum(axis=1, dtype=float)
            term_weights *= _exp_digamma(gamma)[:, None]
            term_weights *= counts / term_weights.sum(axis=0)
            for total, expected_counts in zip(stats, term_weights):
                total += np.bincount(
                    indices.ravel(), expected_counts.ravel(), len(total)
                )
    feature_ids = np.append(
        np.flatnonzero(stats[:, :_TEXT_STATS_INDEX].any(axis=0)), _TEXT_STATS_INDEX
    )
    yield pa.record_batch(
        [feature_ids, *stats.take(feature_ids, axis=1)], ["feature", *names]
    )


def _infer_topic_weights(
    affinities: np.ndarray, prior: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches):
        gamma = np.tile(prior, (len(chunk), 1))
        for rows, indices, counts in _bucket_by_length(chunk):
            gamma[rows] = _run_e_step(affinities.take(indices, axis=1), counts, prior).T
        gamma /= gamma.sum(axis=1, keepdims=True)
        weights = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * len(prior), gamma.ravel()
        )
        yield from chunk.append_column("weights", weights).to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into chunks large enough to amortize the per-iteration overhead."""
    buffer, entry_count = [], 0
    for batch in batches:
        buffer.append(batch)
        entry_count += len(batch) + len(batch["indices"].flatten())
        if entry_count >= _ENTRIES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, entry_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _bucket_by_length(
    chunk: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row numbers, feature indices and zero-padded counts for documents of similar length.

    The indices and counts have shape (entries, documents).
    """
    index_lists = chunk["indices"].combine_chunks()
    indices = index_lists.flatten().to_numpy()
    lengths = index_lists.value_lengths().to_numpy()
    counts = chunk["values"].combine_chunks().flatten().to_numpy().astype(np.float32)
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(3 * np.log2(lengths + 1))
    for bucket in np.unique(buckets[lengths > 0]):
        rows = np.flatnonzero(buckets == bucket)
        entry = np.arange(lengths[rows].max())[:, None]
        positions = offsets[rows] + np.minimum(entry, lengths[rows] - 1)
        yield rows, indices[positions].astype(np.intp), counts[positions] * (
            entry < lengths[rows]
        )


def _run_e_step(
    term_weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Iterate each document's variational parameters (gamma) until they converge.

    ``term_weights`` holds the affinities with shape (topics, entries, documents). The result has
    shape (topics, documents).
    """
    gamma = np.ones((len(prior), counts.shape[1]), np.float32)
    final_gamma = gamma.copy()
    alpha = prior.astype(np.float32)[:, None]
    doc_ids = np.arange(counts.shape[1])
    active = np.full(counts.shape[1], True)
    # Scale the tolerance for very long documents, where rounding error could prevent convergence.
    tolerances = np.maximum(_TOLERANCE, 1e-5 * counts.sum(axis=0)) * len(prior)
    while len(doc_ids):
        topic_weights = _exp_digamma(gamma)
        prev_gamma = gamma
        scaled_counts = counts / np.einsum("ket,kt->et", term_weights, topic_weights)
        gamma = alpha + topic_weights * np.einsum(
            "ket,et->kt", term_weights, scaled_counts
        )
        converged = np.flatnonzero(
            active & ~(np.abs(gamma - prev_gamma).sum(axis=0) > tolerances)
        )
        final_gamma[:, doc_ids[converged]], active[converged] = (
            gamma[:, converged],
            False,
        )
        if 3 * np.count_nonzero(active) <= 2 * len(doc_ids):
            state, remaining = (
                term_weights,
                counts,
                gamma,
                tolerances,
                doc_ids,
                active,
            ), np.flatnonzero(active)
            term_weights, counts, gamma, tolerances, doc_ids, active = (
                x.take(remaining, -1) for x in state
            )
    return final_gamma


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to about five digits without computing a logarithm."""
    shifted = x + 1.5
    series = shifted + 1 / (24 * shifted + 3.4 / shifted)
    return series * np.exp(np.maximum(-1 / x - 1 / (x + 1), _MIN_EXPONENT))


def _digamma(x: np.ndarray) -> np.ndarray:
    y = 1 / (x + 6)
    return (
        -np.log(y)
        - y / 2
        - y**2 * (1 / 12 - y**2 / 120)
        - sum(1 / (x + n) for n in range(6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = 1 / (x + 6)
    return y + y**2 / 2 + y**3 / 6 - y**5 / 30 + sum(1 / (x + n) ** 2 for n in range(6))
