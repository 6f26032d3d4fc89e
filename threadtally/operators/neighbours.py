"""Approximate nearest-neighbour search for word vectors using locality-sensitive hashing (LSH).

Vectors are hashed into buckets with random hyperplanes (Charikar, 2002), and exact similarities
are computed only within a bucket. Larger inputs use more hyperplanes and correspondingly more
hash tables, which keeps recall constant at any scale.
Oversized buckets are split into blocks, and each pair of blocks (a tile) is scored in its own task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from threadtally.operators.ranking import top_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary

BLOCK_WORDS = 2_048
# Neighbours at this cosine similarity are found with TARGET_RECALL; closer ones with higher recall.
MIN_RECALL_SIMILARITY = 0.25
TARGET_RECALL = 0.95

_PAIRS_SCHEMA = "word STRING, related_word STRING, similarity DOUBLE"


def compute_lsh_params(
    word_count: int, block_words: int, faint: float
) -> tuple[int, int]:
    """Return the number of hyperplanes and hash tables for block-sized buckets at target recall."""
    num_planes = max(1, math.ceil(math.log2(max(word_count, 1) / block_words)))
    collision_prob = (1 - math.acos(faint) / math.pi) ** num_planes
    return num_planes, math.ceil(
        math.log1p(-TARGET_RECALL) / math.log1p(-collision_prob)
    )


def find_nearest_words(
    vectors: DataFrame,
    dimensions: int,
    size: int,
    block_words: int = BLOCK_WORDS,
    faint: float = MIN_RECALL_SIMILARITY,
) -> DataFrame:
    """Return the ``size`` nearest neighbours of each ``word`` by cosine similarity.

    Vectors are sparse, with indices in ``axes`` and values in ``weights``. ``faint`` is the
    minimum similarity at which the target recall must be met.
    """
    vectors = materialize(vectors)
    num_planes, num_tables = compute_lsh_params(vectors.count(), block_words, faint)

    # Define the UDFs and their helper locally so executors don't need this package installed.
    def to_unit_vectors(indices: pd.Series, weights: pd.Series) -> np.ndarray:
        matrix = np.zeros((len(indices), dimensions))
        for row, row_indices, row_weights in zip(matrix, indices, weights):
            row[row_indices] = row_weights
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def hash_to_buckets(indices: pd.Series, weights: pd.Series) -> pd.Series:
        matrix = to_unit_vectors(indices, weights)
        rng = np.random.default_rng(0)
        signatures = (
            matrix @ rng.normal(size=(dimensions, num_planes)) > 0
            for _ in range(num_tables)
        )
        return pd.Series(
            list(
                np.column_stack(
                    [bits @ 2 ** np.arange(num_planes) for bits in signatures]
                )
            )
        )

    def find_nearest_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        queries = tile[tile["asks"]]
        candidates = tile[tile["offers"]].sort_values("word")
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        left, right = (
            to_unit_vectors(side["axes"], side["weights"])
            for side in (queries, candidates)
        )
        similarity = left @ right.T
        k = min(size + 1, len(candidates))
        top_indices = np.argpartition(similarity, -k, axis=1)[:, -k:]
        return pd.DataFrame(
            {
                "word": queries["word"].to_numpy().repeat(k),
                "related_word": candidates["word"].to_numpy()[top_indices.ravel()],
                # Round so that a pair gets the same similarity in every tile it appears in.
                "similarity": np.take_along_axis(similarity, top_indices, axis=1)
                .ravel()
                .round(9),
            }
        )

    buckets = pandas_udf(hash_to_buckets, "ARRAY<BIGINT>")("axes", "weights")
    tiles = _in_tiles(materialize(vectors.withColumn("buckets", buckets)), block_words)
    scored_pairs = (
        tiles.groupBy("repeat", "bucket", "row", "column")
        .applyInPandas(find_nearest_in_tile, _PAIRS_SCHEMA)
        .where("word != related_word")
        .groupBy("word", "related_word")
        .agg(F.max("similarity").alias("similarity"))
    )
    order_by = [desc("similarity"), "related_word"]
    ranked = top_per_group(scored_pairs, ["word"], order_by, size, "related_rank")
    return ranked.select("word", "related_rank", "related_word", "similarity")


def _in_tiles(vectors: DataFrame, block_words: int) -> DataFrame:
    """Replicate each vector to its block's tile row as a query and tile column as a candidate."""
    bucketed = vectors.select(
        "*", posexplode("buckets").alias("repeat", "bucket")
    ).drop("buckets")
    block_counts = bucketed.groupBy("repeat", "bucket").agg(
        ceil(count("*") / block_words).alias("n")
    )
    block = pmod(xxhash64("word"), col("n")).alias("block")
    other_block = explode(sequence(lit(0), col("n") - 1)).alias("other")
    tiles_expr = "inline(array_distinct(array((block, other), (other AS block, block AS other))))"
    return (
        join_summary(bucketed, block_counts, ["repeat", "bucket"])
        .select("*", block, other_block)
        .selectExpr("*", f"{tiles_expr} AS (row, column)")
        .selectExpr("*", "block = row AS asks", "block = column AS offers")
    )
