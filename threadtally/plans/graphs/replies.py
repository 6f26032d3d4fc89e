"""Comment reply trees and the author reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from threadtally.functions.posts import COMMENT_PREFIX, is_person, extract_linked_id
from threadtally.modes import COMMENT
from threadtally.operators.connectivity import find_roots_and_depths
from threadtally.operators.page_rank import page_rank
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.sources.inputs import Inputs


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's root, depth and branch size in its reply tree.

    A comment whose parent wasn't collected is the root of its own branch. A branch is ``attached``
    if its root replies directly to the submission. A chain that leads to a cycle has no root.
    """
    comments = materialize(
        Inputs(spark, data_dir)
        .posts(COMMENT)
        .select(
            "id",
            "link_id",
            extract_linked_id("parent_id", COMMENT_PREFIX).alias("answers"),
            (col("parent_id") == col("link_id")).alias("top_level"),
        )
    )
    candidate_parents = comments.select(col("id").alias("parent"))
    # Top-level comments use their own id as the join key to avoid skew on the null key.
    key_matches = coalesce("answers", "id") == col("parent")
    parents = comments.join(
        candidate_parents, key_matches & col("answers").isNotNull(), "left"
    )
    with_depths = materialize(
        comments.join(find_roots_and_depths(parents), "id", "left")
    )
    branches = with_depths.groupBy("root_id").agg(
        count("*").alias("branch_size"),
        F.max(col("top_level") & (col("depth") == 0)).alias("attached"),
    )
    return (
        join_summary(with_depths, branches, ["root_id"], "left")
        .select(
            "id",
            "link_id",
            "root_id",
            col("depth").cast("int"),
            "branch_size",
            "attached",
        )
        .fillna(False, ["attached"])
    )


def author_reply_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score author influence with PageRank over the reply graph, across all subreddits."""
    comments = materialize(
        Inputs(spark, data_dir)
        .posts(COMMENT)
        .filter(is_person())
        .select(
            "id",
            "author",
            extract_linked_id("parent_id", COMMENT_PREFIX).alias("answers"),
        )
    )
    edges = (
        comments.selectExpr("answers AS id", "author AS source")
        .join(comments.selectExpr("id", "author AS target"), "id")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).selectExpr(
        "node AS author",
        "sent AS replies_sent",
        "received AS replies_received",
        "score",
    )
