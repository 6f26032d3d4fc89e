"""Word vectors from co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    signum,
    struct,
    xxhash64,
)

from threadtally.functions.text import drop_first
from threadtally.operators.reuse import materialize

DIMENSIONS = 512


def build_word_vectors(
    docs: DataFrame, window_size: int = 3, min_contexts: int = 100
) -> DataFrame:
    """Build a sparse vector (``axes``, ``weights``) for each frequent word in the ``words`` arrays.

    A word is represented by its positive pointwise mutual information (PPMI) with the words up to
    ``window_size`` positions away, which is what skip-gram training approximates (Levy and
    Goldberg, 2014). Signed feature hashing maps these contexts to a fixed number of dimensions.
    All statistics are sums, so the vectors don't depend on how the input is partitioned.

    A word is frequent if it has at least ``min_contexts`` co-occurrences. The threshold is
    absolute, so adding documents never drops a word from the vocabulary.
    """
    pairs = _count_context_pairs(docs, window_size)
    total = pairs.agg(F.sum("together")).first()[0] or 0
    vocabulary = materialize(
        pairs.groupBy("word")
        .agg(F.sum("together").alias("contexts"))
        .filter(col("contexts") >= min_contexts)
    )
    pmi = log(col("together") / col("contexts") * total / col("its_contexts"))
    context_hash = xxhash64("context")
    return (
        pairs.join(vocabulary, "word")
        .join(vocabulary.toDF("context", "its_contexts"), "context")
        .filter(pmi > 0)
        .groupBy("word", pmod(context_hash, lit(DIMENSIONS)).alias("axis"))
        .agg(F.sum(signum(context_hash) * pmi).alias("weight"))
        .filter("weight != 0")
        .groupBy("word")
        .agg(collect_list(struct("axis", "weight")).alias("entries"))
        .selectExpr("word", "entries.axis AS axes", "entries.weight AS weights")
    )


def _count_context_pairs(docs: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences of each ``word`` and ``context``, in either order, as ``together``."""
    shifted = [
        drop_first("words", n).alias(f"after_{n}") for n in range(1, window_size + 1)
    ]
    windows = docs.select(inline(arrays_zip(col("words").alias("word"), *shifted)))
    pair_counts = materialize(
        windows.select("word", explode(array(*windows.columns[1:])).alias("context"))
        .filter("word != context")
        .groupBy(
            least("word", "context").alias("a"), greatest("word", "context").alias("b")
        )
        .agg(count("*").alias("together"))
    )
    return pair_counts.selectExpr("stack(2, a, b, b, a) AS (word, context)", "together")
