"""Audience overlap between subreddits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from threadtally.functions.posts import is_person
from threadtally.operators.ranking import top_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.sources.inputs import Inputs

_SUBREDDITS_PER_SALT = 200


def subreddit_audience_overlap(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Find each subreddit's nearest neighbors by the Jaccard similarity of their author sets."""
    posts = Inputs(spark, data_dir).all_posts().filter(is_person())
    members = materialize(posts.select("author", "subreddit").distinct())
    audience_sizes = materialize(
        members.groupBy("subreddit").agg(count("*").alias("people"))
    )
    overlaps = (
        _count_shared_authors(members)
        .join(audience_sizes, "subreddit")
        .join(audience_sizes.toDF("other_subreddit", "other_people"), "other_subreddit")
        .withColumn(
            "jaccard", expr("shared_people / (people + other_people - shared_people)")
        )
    )
    sort_keys = [desc("jaccard"), "other_subreddit"]
    return top_per_group(
        overlaps, ["subreddit"], sort_keys, size, "overlap_rank"
    ).select(
        *["subreddit", "overlap_rank", "other_subreddit"],
        *["people", "other_people", "shared_people", "jaccard"],
    )


def _count_shared_authors(members: DataFrame) -> DataFrame:
    """Count the authors shared by each pair of subreddits.

    The self-join is salted to avoid skew from authors who post in many subreddits.
    """
    subreddit_counts = members.groupBy("author").count().filter("count > 1")
    num_salts = ceil(col("count") / _SUBREDDITS_PER_SALT)
    shared_members = join_summary(members, subreddit_counts, ["author"])
    left = shared_members.withColumn("salt", pmod(xxhash64("subreddit"), num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    right = shared_members.select(
        "author", col("subreddit").alias("other_subreddit"), all_salts
    )
    return (
        left.join(right, ["author", "salt"])
        .filter("subreddit != other_subreddit")
        .groupBy("subreddit", "other_subreddit")
        .agg(count("*").alias("shared_people"))
    )
