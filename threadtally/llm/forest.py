"""A random forest that is trained with Spark ML and scores rows as a plain SQL expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    from_json,
    lit,
    size,
    when,
)

from threadtally.storage import create_scratch_folder

_TREES_SCHEMA = "ARRAY<ARRAY<STRUCT<feature: INT, limit: DOUBLE, below: INT, above: INT, share: DOUBLE>>>"


@dataclass(frozen=True)
class Forest:
    """A forest serialized as JSON. Each tree is a list of nodes, and leaves point to themselves."""

    trees: str
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability of a feature array, averaged over all trees."""

        def score_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_left = features[node["feature"]] <= node["limit"]
                return tree[when(is_left, node["below"]).otherwise(node["above"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "share"
            ]

        trees = from_json(lit(self.trees), _TREES_SCHEMA)
        total = aggregate(trees, lit(0.0), lambda acc, tree: acc + score_tree(tree))
        return total / size(trees)


ALWAYS_POSITIVE_FOREST = Forest('[[{"share": 1.0}]]', depth=0)


def fit_forest(examples: DataFrame, n_trees: int, depth: int, seed: int) -> Forest:
    """Train a random forest to predict a boolean ``label`` from a ``features`` array."""
    spark = examples.sparkSession
    train_df = examples.select(
        col("label").cast("int"), array_to_vector("features").alias("vector")
    )
    classifier = RandomForestClassifier(
        featuresCol="vector", numTrees=n_trees, maxDepth=depth, seed=seed
    )
    model_path = f"{create_scratch_folder(spark, 'forest')}/model"
    classifier.fit(train_df).save(model_path)
    trees: list[list[dict]] = [[] for _ in range(n_trees)]
    for tree_id, node in sorted(spark.read.parquet(f"{model_path}/data").collect()):
        trees[tree_id].append(_node_to_dict(node))
    return Forest(json.dumps(trees), depth)


def _node_to_dict(node: Row) -> dict:
    is_leaf = node.leftChild < 0
    return {
        "feature": 0 if is_leaf else node.split.featureIndex,
        "limit": 0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0],
        "below": node.id if is_leaf else node.leftChild,
        "above": node.id if is_leaf else node.rightChild,
        "share": sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1),
    }
