"""Unsupervised topic models and word embeddings."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from threadtally.modes import SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, exclude_bot_posts
from threadtally.operators.neighbours import find_nearest_words
from threadtally.operators.ranking import top_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.term_counts import extract_weekly_terms
from threadtally.operators.topics import fit_topics
from threadtally.operators.word_vectors import DIMENSIONS, build_word_vectors
from threadtally.sources.inputs import Inputs

_TOPICS_SCHEMA = (
    "subreddit STRING, week_start DATE, topic_id INT, topic_name STRING, titles BIGINT,"
    " share DOUBLE"
)
_NAME_TERMS = 5
# Total term pseudo-count of each topic's prior. Much higher values collapse all topics into the largest.
_PRIOR_TERMS = 500
_SEED = 7


def title_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 8,
    min_titles: int = 3,
    features: int = 1 << 16,
    passes: int = 15,
) -> DataFrame:
    """Fit an LDA model on title terms and compute weekly topic shares per subreddit.

    Terms that occur in at least ``min_titles`` titles are hashed into ``features`` buckets to keep
    the model size fixed, and each pass uses all titles. A topic is named after its most distinctive
    terms. ``share`` is its mean weight over the week's distinct ``titles``; a title with no
    qualifying term gets uniform weights. Returns no rows if no term qualifies.
    """
    inputs = Inputs(spark, data_dir)
    titles = extract_weekly_terms(
        inputs.posts(SUBMISSION), SUBMISSION, inputs.lexicon()
    )
    titles = _drop_rare_terms(titles.select(*WEEKLY_KEYS, "terms"), min_titles)
    hasher = HashingTF(numFeatures=features, inputCol="terms", outputCol="features")
    hashed = hasher.transform(titles).withColumn("features", unwrap_udt("features"))
    hashed = materialize(
        hashed.select(*WEEKLY_KEYS, "terms", "features.indices", "features.values")
    )
    has_terms = F.size("terms") > 0
    if hashed.filter(has_terms).isEmpty():
        return spark.createDataFrame([], _TOPICS_SCHEMA)

    model = fit_topics(hashed, topics, features, passes, _PRIOR_TERMS / features, _SEED)
    uniform_weights = lit([1 / topics] * topics)
    weights = (
        when(has_terms, col("weights")).otherwise(uniform_weights).alias("weights")
    )
    title_weights = materialize(
        model.with_weights(hashed).select(*WEEKLY_KEYS, "terms", weights)
    )
    by_topic = title_weights.select(
        *WEEKLY_KEYS, posexplode("weights").alias("topic_id", "weight")
    )
    return (
        by_topic.groupBy(*WEEKLY_KEYS, "topic_id")
        .agg(count("*").alias("titles"), avg("weight").alias("share"))
        .join(_build_topic_names(title_weights, topics), "topic_id")
        .select(*WEEKLY_KEYS, "topic_id", "topic_name", "titles", "share")
    )


def related_words(
    spark: SparkSession, data_dir: str, size: int = 10, min_contexts: int = 100
) -> DataFrame:
    """Find each frequent word's nearest neighbours by context similarity in titles and comments.

    A word is frequent if it has at least ``min_contexts`` co-occurrences, regardless of corpus size.
    """
    inputs = Inputs(spark, data_dir)
    texts = exclude_bot_posts(inputs.all_posts()).select("post_text").distinct()
    texts = inputs.lexicon().with_words(texts, "post_text")
    return find_nearest_words(
        build_word_vectors(texts, min_contexts=min_contexts), DIMENSIONS, size
    )


def _drop_rare_terms(titles: DataFrame, min_titles: int) -> DataFrame:
    """Remove ``terms`` that occur in fewer than ``min_titles`` titles, keeping every title.

    Rare terms account for few occurrences, so it is cheaper to collect those per title and filter
    them out than to collect the frequent ones.
    """
    titles = materialize(titles.withColumn("row", monotonically_increasing_id()))
    title_terms = titles.select("row", explode(array_distinct("terms")).alias("term"))
    vocabulary = (
        title_terms.groupBy("term")
        .count()
        .filter(col("count") >= min_titles)
        .select("term")
    )
    rare_terms = (
        title_terms.join(
            materialize(vocabulary).hint("shuffle_hash"), "term", "left_anti"
        )
        .groupBy("row")
        .agg(collect_list("term").alias("rare"))
    )
    frequent_terms = F.filter("terms", lambda term: ~array_contains("rare", term))
    terms = when(col("rare").isNull(), col("terms")).otherwise(frequent_terms)
    return titles.join(rare_terms.hint("merge"), "row", "left").select(
        *WEEKLY_KEYS, terms.alias("terms")
    )


def _build_topic_names(title_weights: DataFrame, topics: int) -> DataFrame:
    """Name each topic after its highest-scoring terms.

    A term's score is the topic weight minus the uniform weight, summed over its title occurrences.
    """
    excess_weights = [
        F.sum(col("weights")[topic] - 1 / topics) for topic in range(topics)
    ]
    scores = (
        title_weights.select("weights", explode("terms").alias("term"))
        .groupBy("term")
        .agg(array(*excess_weights).alias("excesses"))
        .select("term", posexplode("excesses").alias("topic_id", "excess"))
    )
    top_terms = top_per_group(
        scores, ["topic_id"], [desc("excess"), "term"], _NAME_TERMS, "rank"
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_id").agg(
        array_join(sorted_terms, ", ").alias("topic_name")
    )
