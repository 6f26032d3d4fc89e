"""Per-document token counts for flat token files that have no index.

Each file is an array of token ids with an end-of-document id after every document. Files of any
size are split into blocks, and a task finds the separators in a block with one vectorised
comparison. A prefix scan over the blocks then computes the number of preceding documents and the
end offset of the last one, which resolves documents that span block boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
)

from threadtally.operators.ranking import with_preceding_aggregates
from threadtally.operators.reuse import materialize

BLOCK_TOKENS = 1 << 22


def count_tokens(
    spark: SparkSession,
    path: str,
    end_of_document: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in a token file, directory or glob pattern.

    Each row has the ``file``, the document's 0-based ``ordinal`` in it, its ``start`` token offset
    and ``n_tokens``, excluding the separator. Consecutive separators yield an empty document.
    Tokens after the last separator form a document with ``terminated`` set to false, and a
    trailing partial token is ignored. Empty files and directories yield no rows. ``dtype`` is the
    NumPy dtype of the token ids.
    """
    limits = np.iinfo(np.dtype(dtype))
    if not limits.min <= end_of_document <= limits.max:
        raise ValueError(f"The id {end_of_document} can't occur in a file of {dtype}")
    files = spark.read.format("binaryFile").load(path)
    files = files.selectExpr(
        "path AS file", f"length DIV {np.dtype(dtype).itemsize} AS size"
    )
    offsets = sequence(lit(0), col("size") - 1, lit(block_tokens))
    blocks = files.filter("size > 0").withColumn("offset", explode(offsets))
    # Block rows are tiny but expensive to process, so set the partition count explicitly.
    blocks = blocks.repartition(
        4 * spark.sparkContext.defaultParallelism, "file", "offset"
    )
    scan_partition = partial(
        _scan_blocks, end_of_document, np.dtype(dtype), block_tokens
    )
    scanned = blocks.mapInArrow(
        scan_partition, "file STRING, size BIGINT, offset BIGINT, ends ARRAY<BIGINT>"
    )

    aggregates = {
        "n_before": (F.sum, F.size("ends")),
        "end_before": (F.max, array_max("ends")),
    }
    indexed_blocks = with_preceding_aggregates(
        materialize(scanned), ["file"], ["offset"], aggregates
    )
    start = coalesce(get("ends", col("place") - 1), "end_before", lit(-1)) + 1
    return indexed_blocks.select("*", posexplode("ends").alias("place", "end")).select(
        "file",
        (coalesce("n_before", lit(0)) + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("size")).alias("terminated"),
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow filesystem and path, for use inside tasks."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _scan_blocks(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, (file, size, offset) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            filesystem, path = resolve_filesystem(file)
            n_tokens = min(block_tokens, size - offset)
            with filesystem.open_input_file(path) as source:
                content = source.read_at(
                    n_tokens * dtype.itemsize, offset * dtype.itemsize
                )
            tokens = np.frombuffer(content, dtype, n_tokens)
            end_offsets = offset + np.flatnonzero(tokens == separator)
            if offset + n_tokens == size and tokens[-1] != separator:
                end_offsets = np.append(end_offsets, size)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([end_offsets], pa.list_(pa.int64()))
            )
