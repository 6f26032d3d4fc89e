"""Adjacency and co-occurrence graphs of title words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
)

from threadtally.functions.text import adjacent_pairs
from threadtally.operators.connectivity import connected_components
from threadtally.operators.page_rank import page_rank
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.plans.wordcounts.phrases import distinct_title_words, word_cooccurrence
from threadtally.sources.inputs import Inputs


def keyword_graph_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank each subreddit's keywords with TextRank over the graph of adjacent title words.

    No edge links two subreddits, so a single run ranks them all and scores average 1 in each.
    """
    first = _word_node("first_word")
    second = _word_node("second_word")
    symmetric_edges = stack(lit(2), first, second, second, first).alias(
        "source", "target"
    )
    edges = (
        distinct_title_words(Inputs(spark, data_dir))
        .select("subreddit", inline(adjacent_pairs("words")))
        .filter("first_word != second_word")
        .groupBy(
            "subreddit",
            least("first_word", "second_word").alias("first_word"),
            greatest("first_word", "second_word").alias("second_word"),
        )
        .agg(count("*").alias("weight"))
        .select(symmetric_edges, "weight")
    )
    ranks = page_rank(edges, iterations)
    return ranks.selectExpr("node.*", "sent AS strength", "relative_score AS score")


def word_clusters(
    spark: SparkSession, data_dir: str, min_titles: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Cluster each subreddit's title words by connected components of the co-occurrence graph.

    A cluster is named after its lexicographically smallest word. Words with no edge meeting
    ``min_jaccard`` are excluded.
    """
    pairs = word_cooccurrence(spark, data_dir, min_titles).filter(
        col("jaccard") >= min_jaccard
    )
    edges = pairs.select(
        _word_node("word_a").alias("a"), _word_node("word_b").alias("b")
    )
    words = materialize(connected_components(edges).select("node.*", "component"))
    clusters = words.groupBy("component").agg(
        F.min("word").alias("cluster_word"), count("*").alias("cluster_size")
    )
    return join_summary(words, clusters, ["component"]).drop("component")


def _word_node(word_column: str) -> Column:
    return struct("subreddit", col(word_column).alias("word"))
