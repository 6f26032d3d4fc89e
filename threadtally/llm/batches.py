"""Vectorised views of the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19


class TokenizedTexts:
    """The words of some texts, in order: the runs of characters between ASCII white space.

    ``ids`` gives each word's place in ``vocabulary``, ``owner`` the number of its text, and
    ``counts`` the number of words in each text. A null text has none.
    """

    def __init__(self, texts: pa.Array) -> None:
        pieces = pc.ascii_split_whitespace(texts)
        flat = pieces.flatten()
        is_word = pc.not_equal(flat, "")
        encoded = flat.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.owner: np.ndarray = (
            pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owner, minlength=len(texts))

    def totals(self, of_word: pa.Array) -> np.ndarray:
        """Each text's sum of a number or flag that is given for each entry of the vocabulary."""
        return run_sums(as_numpy(of_word)[self.ids], self.counts)

    def windows(self, width: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Every run of ``width`` words inside a text: one array of ids per place, and the owners.

        A shorter text that has words gives one window, filled up with an id past the vocabulary.
        """
        lengths = np.where(self.counts > 0, np.maximum(self.counts, width), 0)
        ids = np.full(lengths.sum(), len(self.vocabulary), np.int32)
        ids[expand_ranges(run_starts(lengths), self.counts)] = self.ids
        per_text = np.maximum(lengths - width + 1, 0)
        first = expand_ranges(run_starts(lengths), per_text)
        return [ids[first + step] for step in range(width)], run_indices(per_text)


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow values without nulls as a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def factorize_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Number the distinct rows of some columns of non-negative 32-bit integers, exactly."""
    for column in others:
        pairs = first.astype(np.int64) << 32 | column
        first = pa.array(pairs).dictionary_encode().indices.to_numpy()
    return first


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins."""
    return np.cumsum(lengths) - lengths


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of some consecutive runs, which may be empty."""
    sums = np.zeros(len(lengths), np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, run_starts(lengths)[filled], dtype=np.int64)
    return sums


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each element of some consecutive runs is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges with these starts and lengths."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that each exceed ``limit`` by less than their last weight."""
    cuts = np.flatnonzero(np.diff(run_starts(weights) // limit)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(weights)]))


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Slices of whole texts whose words fit the processor's cache. A long text stays whole."""
    return portions(as_numpy(pc.binary_length(texts).fill_null(0)), CHUNK_BYTES)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``column`` so that no group is divided.

    One group is held in memory, so the caller must have bounded their size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if pending and pending[-1][column][-1] != batch[column][0]:
            yield pa.concat_batches(pending)
            pending = []
        last = group_bounds(batch[column])[-2]
        if last:
            yield pa.concat_batches([*pending, batch[:last]])
            pending = []
        pending.append(batch[last:])
    if pending:
        yield pa.concat_batches(pending)


def group_bounds(groups: pa.Array) -> np.ndarray:
    """Where each run of equal values or structs begins, followed by the array's length."""
    fields = groups.flatten() if pa.types.is_struct(groups.type) else [groups]
    changes = np.any(
        [as_numpy(pc.not_equal(field[1:], field[:-1])) for field in fields], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(groups)]])
