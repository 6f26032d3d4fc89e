"""Identify cliques in large groups of near-duplicate texts without pairwise comparisons.

A few texts are sampled from each group, and the shingles that most of them share form the consensus.
Each text is compared with the consensus once. An exact bound guarantees that texts close enough to
it are similar to each other, so their edges can be counted without being enumerated. The sample
affects only how many texts skip the pairwise search, never which texts are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from threadtally.llm.batches import group_bounds, iter_text_chunks
from threadtally.llm.documents import with_texts
from threadtally.llm.minhash import SimilarityConfig, near_consensus
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary

_CONSENSUS_SAMPLE_SIZE = 9
_TEXTS_PER_SALT = 64
_MEMBER_COLUMNS = ["key", "number", "copies", "home"]


def find_cliques(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    skew_threshold: int,
) -> DataFrame:
    """Find one clique of similar texts per ``home`` with more than ``skew_threshold`` candidates.

    Candidates are distinct texts with at least one word. Each has a ``node`` (its document key), a
    unique ``number`` and a ``copies`` count. Returns one row per clique member: its ``node``, the
    clique's minimum number as ``clique``, the clique's minimum node as ``root``, and the number of
    ``links`` to the other members.
    """
    members = materialize(_get_skewed_group_members(candidates, skew_threshold))
    # Assign each text to one salt bucket of its group, and replicate sampled texts to every bucket.
    replicated = with_texts(members, docs).withColumn(
        "errand", expr("explode(sequence(-1, IF(is_model, lanes - 1, -1)))")
    )
    salt = expr("IF(errand < 0, pmod(xxhash64(key), lanes), errand)").alias("lane")
    clique_members = materialize(
        replicated.select(
            *_MEMBER_COLUMNS, salt, (col("errand") >= 0).alias("is_model"), "text"
        )
        .repartition("home", "lane")
        .sortWithinPartitions("home", desc("is_model"))
        .mapInArrow(
            partial(_select_clique_members, similarity),
            members.select(_MEMBER_COLUMNS).schema,
        )
    )
    cliques = clique_members.groupBy("home").agg(
        F.min("number").alias("clique"),
        F.min("key").alias("root"),
        F.sum("copies").alias("rows"),
    )
    return join_summary(clique_members, cliques, ["home"]).selectExpr(
        "key AS node", "rows - copies AS links", "root", "clique"
    )


def _get_skewed_group_members(candidates: DataFrame, skew_threshold: int) -> DataFrame:
    node_hash = xxhash64("node")
    samples = candidates.groupBy(
        "home", pmod(node_hash, lit(_CONSENSUS_SAMPLE_SIZE))
    ).agg(count("*").alias("texts"), min_by("number", node_hash).alias("model"))
    skewed_groups = (
        samples.groupBy("home")
        .agg(F.sum("texts").alias("texts"), collect_list("model").alias("models"))
        .filter(col("texts") > skew_threshold)
    )
    # Salt buckets are streamed and can be any size, so there is no need for more buckets than tasks.
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_summary(
        candidates.withColumnRenamed("node", "key"), skewed_groups, ["home"]
    ).select(
        *_MEMBER_COLUMNS,
        least(ceil(col("texts") / _TEXTS_PER_SALT), lit(n_partitions)).alias("lanes"),
        array_contains("models", col("number")).alias("is_model"),
    )


def _select_clique_members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group, sample_texts = None, set()
    for batch in filter(len, batches):
        for start, end in pairwise(group_bounds(batch["home"])):
            rows = batch[start:end]
            if rows["home"][0].as_py() != current_group:
                current_group = rows["home"][0].as_py()
                sample_texts = set()
            sample_texts.update(rows["text"].filter(rows["is_model"]).to_pylist())
            rows = rows.filter(pc.invert(rows["is_model"]))
            for chunk in iter_text_chunks(rows["text"]):
                is_member = near_consensus(
                    rows["text"][chunk], sample_texts, similarity
                )
                yield rows[chunk].select(_MEMBER_COLUMNS).filter(is_member)
