"""N-gram counts, collocations and word co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline

from threadtally.functions.text import adjacent_pairs, ngrams
from threadtally.modes import COMMENT, SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, exclude_bot_posts
from threadtally.operators.cooccurrence import count_cooccurrences
from threadtally.operators.portions import materialize_if_large
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.operators.term_counts import explode_terms, extract_weekly_terms
from threadtally.sources.inputs import Inputs


def distinct_title_words(inputs: Inputs) -> DataFrame:
    """Return the ``words`` of non-bot titles, deduplicating titles per subreddit over all time."""
    titles = (
        exclude_bot_posts(inputs.posts(SUBMISSION))
        .select("subreddit", "title")
        .distinct()
    )
    return inputs.lexicon().with_words(titles, "title")


def comment_trigram_counts(
    spark: SparkSession, data_dir: str, min_bodies: int = 3
) -> DataFrame:
    """Count recurring trigrams in distinct comments per subreddit and week."""
    inputs = Inputs(spark, data_dir)
    bodies = extract_weekly_terms(inputs.posts(COMMENT), COMMENT, inputs.lexicon())
    return materialize_if_large(
        explode_terms(bodies, ngrams("words", 3), WEEKLY_KEYS, "phrase")
        .groupBy(*WEEKLY_KEYS, "phrase")
        .agg(count_if("once").alias("bodies"), count("*").alias("occurrences"))
        .filter(col("bodies") >= min_bodies)
    )


def bigram_collocations(
    spark: SparkSession, data_dir: str, min_occurrences: int = 3
) -> DataFrame:
    """Score title bigrams by lift to identify collocations.

    ``lift`` is a bigram's observed count divided by its expected count if the two words were
    independent. Rare bigrams are omitted from the output but contribute to the expected counts.
    """
    bigram_counts = materialize(
        distinct_title_words(Inputs(spark, data_dir))
        .select("subreddit", inline(adjacent_pairs("words")))
        .groupBy("subreddit", "first_word", "second_word")
        .agg(count("*").alias("occurrences"))
    )
    marginal_keys = {
        "starting": ["subreddit", "first_word"],
        "ending": ["subreddit", "second_word"],
        "total": ["subreddit"],
    }
    frequent = bigram_counts.filter(col("occurrences") >= min_occurrences)
    for name, keys in marginal_keys.items():
        totals = bigram_counts.groupBy(*keys).agg(F.sum("occurrences").alias(name))
        frequent = join_summary(frequent, totals, keys)
    return frequent.selectExpr(
        *bigram_counts.columns, "occurrences / starting * total / ending AS lift"
    )


def word_cooccurrence(
    spark: SparkSession, data_dir: str, min_titles: int = 3
) -> DataFrame:
    """Compute title co-occurrence counts and Jaccard similarity for word pairs, adjacent or not."""
    pairs = count_cooccurrences(
        distinct_title_words(Inputs(spark, data_dir)), min_titles
    )
    return pairs.selectExpr(
        "subreddit",
        "word_a",
        "word_b",
        "texts AS titles",
        "texts_a AS titles_a",
        "texts_b AS titles_b",
        "texts / (texts_a + texts_b - texts) AS jaccard",
    )
