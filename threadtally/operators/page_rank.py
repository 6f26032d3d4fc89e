"""Weighted PageRank implemented with iterative joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from threadtally.operators.reuse import materialize

EDGES_PER_SALT = 500_000
_CHECKPOINT_INTERVAL = 7
_POOL_NODE_KEY = -1


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute PageRank over distinct, directed edges (``source``, ``target``, ``weight``).

    Returns each ``node`` with its total outgoing (``sent``) and incoming (``received``) weight,
    its ``score`` and its ``relative_score``. Scores sum to 1 and relative scores average 1.
    Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes.

    Teleport and dangling mass is routed through a virtual pool node, so each iteration is a single
    join and sum with no separate global aggregation. To avoid skew, the edges of high-degree
    nodes, including the pool, are salted and their scores replicated once per salt.

    Edges are stored as one adjacency list per node and salt, so each iteration joins one row per
    list and needs no sort.
    """
    edges = materialize(edges)
    nodes = materialize(_build_nodes(edges, edges_per_salt))
    node_count = nodes.count()
    pool_salts = lit(node_count // edges_per_salt + 1)
    transitions = materialize(
        _build_transitions(edges, nodes, damping, max(node_count, 1), pool_salts)
    )

    # All mass starts in the pool node, so one extra iteration yields the uniform initial scores.
    scores = edges.sparkSession.range(1, numPartitions=1).select(
        lit(_POOL_NODE_KEY).cast("bigint").alias("key"),
        pool_salts.alias("salts"),
        lit(1.0).alias("score"),
    )
    for iteration in range(1, iterations + 2):
        scores = _propagate_scores(scores, transitions)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "key").select(
        "node",
        "sent",
        "received",
        "score",
        (col("score") * node_count).alias("relative_score"),
    )


def _build_nodes(edges: DataFrame, edges_per_salt: int) -> DataFrame:
    """Return each node's total weights, number of ``salts`` and a compact ``key`` for shuffles."""
    sources = edges.selectExpr("source AS node", "weight AS sent", "0 AS received")
    targets = edges.selectExpr("target AS node", "0 AS sent", "weight AS received")
    num_salts = (count_if(col("sent") > 0) / edges_per_salt).cast("int") + 1
    return (
        sources.unionByName(targets)
        .groupBy("node")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            num_salts.alias("salts"),
        )
        .withColumn("key", monotonically_increasing_id())
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float,
    node_count: int,
    pool_salts: Column,
) -> DataFrame:
    """Build an adjacency list (``moves``) per ``key`` and ``salt`` with each target's ``share``."""
    sources = nodes.selectExpr("node AS source", "key", "salts", "sent")
    targets = nodes.select(
        col("node").alias("target"),
        col("key").alias("target_key"),
        col("salts").alias("target_salts"),
        when(col("sent") > 0, 1 - damping).otherwise(1.0).alias("pooled"),
    )
    edge_transitions = (
        edges.join(targets.hint("shuffle_hash"), "target")
        .join(sources.hint("shuffle_hash"), "source")
        .withColumn("share", damping * col("weight") / col("sent"))
    )
    teleport_transitions = targets.withColumns(
        {"key": lit(_POOL_NODE_KEY), "salts": pool_salts, "share": lit(1 / node_count)}
    )
    columns = ["key", "salts", "target_key", "target_salts", "share", "pooled"]
    transitions = edge_transitions.select(columns).unionByName(
        teleport_transitions.select(columns)
    )

    # Credit a target's teleport or dangling mass to the pool in the iteration it receives a score.
    pool_transition = struct(
        lit(_POOL_NODE_KEY).cast("bigint").alias("target_key"),
        pool_salts.alias("target_salts"),
        F.sum(col("share") * col("pooled")).alias("share"),
    )
    adjacency_list = collect_list(struct("target_key", "target_salts", "share"))
    salt = pmod(F.hash("target_key"), col("salts")).alias("salt")
    return transitions.groupBy("key", salt).agg(
        concat(adjacency_list, array(pool_transition)).alias("moves")
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    salted_scores = scores.selectExpr(
        "key", "score", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        transitions.join(salted_scores.hint("shuffle_hash"), ["key", "salt"])
        .select("score", inline("moves"))
        .groupBy("target_key", "target_salts")
        .agg(F.sum(col("score") * col("share")))
        .toDF("key", "salts", "score")
    )
