"""Compare the batched LDA topic model with a per-document reference implementation."""

import math

import numpy as np
import pytest

from tests.support import create_df
from threadtally.operators.topics import fit_topics

SCHEMA = "id INT, indices ARRAY<INT>, values ARRAY<DOUBLE>"


@np.vectorize
def digamma(x):
    return (math.lgamma(x * 1.0001) - math.lgamma(x * 0.9999)) / (x * 0.0002)


def trigamma(x):
    return (digamma(x * 1.001) - digamma(x * 0.999)) / (x * 0.002)


def dirichlet_expectation(concentration):
    return digamma(concentration) - digamma(concentration.sum(axis=-1, keepdims=True))


def infer_document_topics(exp_elog_beta, counts, alpha):
    gamma, prev_gamma = np.ones(len(alpha)), np.inf
    while np.abs(gamma - prev_gamma).mean() > 1e-3:
        weights = np.exp(digamma(gamma))
        prev_gamma = gamma
        gamma = alpha + weights * (exp_elog_beta @ (counts / (weights @ exp_elog_beta)))
    return gamma


def fit_reference_lda(docs, topics, features, passes, term_prior, seed):
    lambda_ = np.random.default_rng(seed).gamma(100, 1 / 100, (topics, features))
    alpha = np.full(topics, 1 / topics)
    for iteration in range(1, passes + 1):
        exp_elog_beta = np.exp(dirichlet_expectation(lambda_))
        sstats = np.zeros_like(lambda_)
        elog_theta = []
        for indices, counts in docs:
            elog_theta.append(
                dirichlet_expectation(
                    infer_document_topics(exp_elog_beta[:, indices], counts, alpha)
                )
            )
            unnormalized_phi = (
                exp_elog_beta[:, indices] * np.exp(elog_theta[-1])[:, None]
            )
            sstats[:, indices] += (
                unnormalized_phi / unnormalized_phi.sum(axis=0) * counts
            )
        learning_rate = (0.1 + iteration) ** -0.51
        lambda_ = (1 - learning_rate) * lambda_ + learning_rate * (sstats + term_prior)
        hessian = trigamma(alpha.sum()) - np.diag(trigamma(alpha))
        step = learning_rate * np.linalg.solve(
            hessian, np.mean(elog_theta, axis=0) - dirichlet_expectation(alpha)
        )
        alpha = alpha - step if (alpha > step).all() else alpha
    return np.exp(dirichlet_expectation(lambda_)), alpha


@pytest.mark.parametrize("tasks", [1, 5])
def test_batched_lda_matches_per_document_reference(spark, monkeypatch, tasks):
    monkeypatch.setattr("threadtally.operators.topics._ENTRIES_PER_CHUNK", 150)
    rng = np.random.default_rng(1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = [
        np.unique(n % 3 * 10 + rng.integers(12, size=1 + n % 17), return_counts=True)
        for n in range(60)
    ]
    rows = [
        (n, indices.tolist(), (1.0 * counts).tolist())
        for n, (indices, counts) in enumerate(docs)
    ]
    count_vectors = create_df(session, SCHEMA, [*rows, (60, [], [])]).repartition(tasks)
    params = {"topics": 3, "features": 32, "passes": 3, "term_prior": 0.1, "seed": 7}

    model = fit_topics(count_vectors, **params)
    exp_elog_beta, alpha = fit_reference_lda(docs, **params)
    assert model.prior == pytest.approx(alpha, rel=1e-3)
    gamma = np.array(
        [
            *(
                infer_document_topics(exp_elog_beta[:, i], counts, alpha)
                for i, counts in docs
            ),
            alpha,
        ]
    )
    weights = [
        row.weights for row in sorted(model.with_weights(count_vectors).collect())
    ]
    assert np.array(weights) == pytest.approx(
        gamma / gamma.sum(axis=1)[:, None], abs=2e-3
    )
