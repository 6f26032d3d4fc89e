"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from threadtally.operators.reuse import materialize


def find_roots_and_depths(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find the ``root_id`` and ``depth`` of each unique ``id``.

    A root has a null parent; every other parent must be an existing id. Nodes whose ancestor chain
    leads to a cycle are omitted.

    Uses pointer jumping: each iteration moves a node's pointer to its ancestor's ancestor, doubling
    the distance covered, and rewrites only unresolved nodes. If any of them leads to a root, the
    shallowest one is resolved, so an iteration with no progress means only cycles remain.
    """
    is_root = col("parent").isNull()
    current = materialize(
        nodes.select(
            "id",
            coalesce("parent", "id").alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("finished"),
        )
    )
    resolved = current.filter("finished")
    while current.select("finished").distinct().count() == 2:
        unresolved = current.filter(~col("finished"))
        ancestors = resolved.unionByName(unresolved).toDF(
            "ancestor", "next", "steps", "arrives"
        )
        current = materialize(
            unresolved.join(ancestors, "ancestor")
            .selectExpr(
                "id",
                "next AS ancestor",
                "depth + steps AS depth",
                "arrives AS finished",
            )
            .hint("rebalance")
        )
        resolved = resolved.unionByName(current.filter("finished"))
    return resolved.selectExpr("id", "ancestor AS root_id", "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``, ``b`` with a node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    member of its neighbourhood with the lowest hash. The hash is reseeded on each iteration, so the
    graph is expected to shrink by a constant factor regardless of its topology.
    """
    edges = materialize(edges.select("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_select_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", "priority").alias("component")
    )
