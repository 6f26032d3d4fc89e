"""Cross-document line deduplication that finds duplicates without shuffling any text.

Each line that meets the minimum length is hashed to 128 bits. Rows are range-partitioned by hash,
document and position, so even the most frequent line is spread across many tasks. Each task scans
its sorted rows, where the first document for a hash retains the line. The result is a run-length
encoded keep bitmap for each document with dropped lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    flatten,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from threadtally.llm.batches import (
    as_numpy,
    group_bounds,
    run_indices,
    run_starts,
    iter_text_chunks,
)
from threadtally.llm.documents import (
    KEY_TYPE,
    join_decisions,
    document_key,
    doc_id_from_key,
    null_to_empty,
    temp_column_name,
)
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_LINES_SCHEMA = f"hash BINARY, key {KEY_TYPE}, position INT"
_MIN_ID_SENTINEL = -(2**63)


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the ``key`` and keep bitmap of each document that has lines to drop.

    The bitmap is stored as ``flips``, the sorted zero-based line numbers at which it toggles
    between keep and drop: ``[2, 4]`` drops lines 2 and 3.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII
    letters. A line of at least ``min_chars`` code points that occurs under at least
    ``min_documents`` ids is kept only under the largest id, with all its occurrences there. Rows
    with the same id count as one document, and a null id sorts below all others. A null text is
    treated as one empty line.
    """
    texts = docs.select(
        document_key().alias("key"), null_to_empty("text").alias("text")
    )
    # Materialize so that the range partitioner's sampling pass reads hashes instead of texts.
    lines = materialize(
        texts.mapInArrow(partial(_hash_lines, min_chars), _LINES_SCHEMA)
    )
    lines = lines.withColumn(
        "holder", coalesce(doc_id_from_key("key"), lit(_MIN_ID_SENTINEL))
    )
    sort_keys = ["hash", desc("holder"), "position", "key.content"]
    # The file row index breaks ties, so even duplicates of one document can span partitions.
    scanned = materialize(
        lines.repartitionByRange(*sort_keys, "_metadata.row_index")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_scan_duplicate_lines, min_documents),
            f"{_LINES_SCHEMA}, holder BIGINT, open BOOLEAN",
        )
    )
    dropped = scanned.filter("NOT open").select("key", "position")
    dropped = dropped.union(
        _resolve_boundary_lines(scanned.filter("open"), min_documents)
    )
    positions = dropped.groupBy("key").agg(collect_set("position").alias("dropped"))
    next_positions = transform("dropped", lambda position: position + 1)
    flips = concat(
        array_except("dropped", next_positions), array_except(next_positions, "dropped")
    )
    return positions.select("key", sort_array(flips).alias("flips"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Filter the lines of each row's ``text`` by its keep bitmap, preserving all rows.

    Rows without a bitmap keep their text, even if it is null. ``with_counts`` adds ``n_lines``
    (the original line count) and ``n_dropped``, replacing any existing columns with those names.
    """
    flips_col = temp_column_name()
    flips = col(flips_col)
    lines = split(null_to_empty("text"), "\n")
    updates = {
        "text": when(flips.isNull(), col("text")).otherwise(
            _join_kept_lines(lines, flips)
        )
    }
    if with_counts:
        signed_flips = transform(
            flips, lambda position, i: position * (2 * (i % 2) - 1)
        )
        n_dropped = aggregate(signed_flips, lit(0), lambda acc, x: acc + x)
        updates["n_lines"] = size(lines).cast("bigint")
        updates["n_dropped"] = coalesce(n_dropped, lit(0)).cast("bigint")
    bitmaps = materialize(bitmaps.select("key", col("flips").alias(flips_col)))
    return join_decisions(docs, bitmaps).withColumns(updates).drop(flips_col)


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the lines that ``build_keep_bitmaps`` drops. All rows remain, even if left empty."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            lines_by_doc = pc.split_pattern(pc.ascii_lower(batch["text"][chunk]), "\n")
            lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
            line_counts = as_numpy(lines_by_doc.value_lengths())
            eligible_idx = np.flatnonzero(as_numpy(pc.utf8_length(lines)) >= min_chars)
            doc_idx = run_indices(line_counts)[eligible_idx]
            encoded = lines.take(eligible_idx).cast(pa.binary()).to_pylist()
            yield pa.record_batch(
                {
                    "hash": pa.array(map(xxhash.xxh3_128_digest, encoded), pa.binary()),
                    "key": batch["key"][chunk].take(doc_idx),
                    "position": (
                        eligible_idx - run_starts(line_counts)[doc_idx]
                    ).astype(np.int32),
                }
            )


def _scan_duplicate_lines(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines and yield those to drop, plus unresolved ones flagged as ``open``.

    Only the first and last hash in a batch can have rows in other batches. Lines from their first
    ``min_documents`` documents stay unresolved, and suffice to decide which document keeps the line.
    """
    for batch in filter(len, batches):
        bounds = group_bounds(batch["hash"])
        run_idx = run_indices(np.diff(bounds))
        doc_ids = as_numpy(batch["holder"])
        doc_idx = np.cumsum(np.concatenate([[False], doc_ids[1:] != doc_ids[:-1]]))
        rank = doc_idx - doc_idx[bounds[:-1]][run_idx]
        is_shared = (rank[bounds[1:] - 1] + 1 >= min_documents)[run_idx]
        is_unresolved = ((run_idx == 0) | (run_idx == run_idx[-1])) & (
            rank < min_documents
        )
        should_emit = is_unresolved | (is_shared & (rank > 0))
        yield batch.append_column("open", pa.array(is_unresolved)).filter(should_emit)


def _resolve_boundary_lines(boundary_lines: DataFrame, min_documents: int) -> DataFrame:
    shared_hashes = (
        boundary_lines.groupBy("hash")
        .agg(
            F.max("holder").alias("keeper"), count_distinct("holder").alias("documents")
        )
        .filter(col("documents") >= min_documents)
    )
    duplicates = join_summary(boundary_lines, shared_hashes, ["hash"]).filter(
        "holder != keeper"
    )
    return duplicates.select("key", "position")


def _join_kept_lines(lines: Column, flips: Column) -> Column:
    def select_kept_lines(line_array: Column) -> Column:
        bounds = concat(array(lit(0)), flips, array(size(line_array)))
        starts = F.filter(bounds, lambda _, i: i % 2 == 0)
        ends = F.filter(bounds, lambda _, i: i % 2 == 1)
        return flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice(line_array, start + 1, end - start),
            )
        )

    # Bind the lines to a lambda argument so the text is split once instead of once per run.
    return array_join(transform(array(lines), select_kept_lines)[0], "\n")
