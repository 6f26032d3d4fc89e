"""The two phases of the cube method of balanced sampling (Deville and Tillé, 2004).

Each unit has an inclusion probability and two balancing variables: document count and word count.
"""

from __future__ import annotations

import numpy as np

_PROBABILITY_TOLERANCE = 1e-9


def sample_oversized_units(
    word_counts: np.ndarray,
    fraction: float,
    remaining_words: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample, largest first, the few units that are too large for the landing phase to balance.

    Each unit is drawn at the rate needed to meet the remaining target, unless the later units
    could then no longer reach the expected word count.
    """
    target_words = fraction * remaining_words
    selected = np.zeros(len(word_counts))
    for i, size in enumerate(word_counts):
        is_drawn = rng.random() * remaining_words < target_words
        remaining_words -= size
        excess = max(size - target_words, 0)
        shortfall = max(target_words - remaining_words, 0)
        selected[i] = is_drawn if excess == shortfall else excess < shortfall
        target_words -= selected[i] * size
    return selected


def run_flight_phase(
    probs: np.ndarray, values: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` (2 or more) remain.

    Any three undecided units have a direction that preserves both expected totals. Each triple
    steps along it until one unit is decided, with the sign chosen at random so that each unit's
    expectation is preserved. Disjoint triples are updated together, so the number of passes is
    logarithmic.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > max_undecided:
        n_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = undecided[: 3 * n_triples].reshape(-1, 3)
        current = probs[triples]
        direction = _null_vectors(values[triples])
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(probs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Resolve the few units left undecided by the flight phase with an exhaustive search.

    The cost function prioritizes word count. An error of one document costs as much as a word
    count error of one tenth of the average document length among these units.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    outcomes = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    n_docs, n_words = values[undecided].sum(axis=0)
    errors = (outcomes - probs[undecided]) @ values[undecided]
    costs = (errors * [0.1 * max(n_words, 1) / max(n_docs, 1), 1]) ** 2
    selected = probs.copy()
    selected[undecided] = outcomes[costs.sum(axis=1).argmin()]
    return selected


def _null_vectors(values: np.ndarray) -> np.ndarray:
    doc_counts = values[..., 0]
    word_counts = values[..., 1]
    vectors = np.cross(doc_counts, word_counts)
    # If the constraints are collinear, any direction that preserves document count preserves both.
    vectors = np.where(
        vectors.any(axis=1, keepdims=True), vectors, np.cross(doc_counts, [0, 0, 1])
    )
    return vectors / abs(vectors).max(axis=1, keepdims=True)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step for each triple that keeps its probabilities within [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
