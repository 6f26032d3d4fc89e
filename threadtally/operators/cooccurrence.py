"""Word co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    to_json,
)

from threadtally.operators.portions import (
    portions,
    shared_among,
    input_sized_partitions,
)
from threadtally.operators.reuse import materialize

# Above this many distinct words, pruning a text's rare words before pairing is worth a shuffle.
SHORT_TEXT_WORDS = 32


def count_cooccurrences(texts: DataFrame, min_texts: int) -> DataFrame:
    """Count pairs ``word_a`` < ``word_b`` found in at least ``min_texts`` texts per ``subreddit``.

    The ``texts`` column counts rows whose ``words`` contain both words; ``texts_a`` and ``texts_b``
    count rows containing each. Pairs are generated within each text and partially aggregated before
    the shuffle. There is no self-join, so even a word in a third of all texts creates no hot key.
    Texts are range-partitioned to target a fixed number of pairs per partition, keeping each
    subreddit's texts adjacent. The final aggregation uses the same number of tasks.
    """
    # The row id lets range partitioning split up many texts that have the same word set.
    word_set = sort_array(array_distinct("words"))
    row_id = monotonically_increasing_id()
    word_sets = texts.select("subreddit", word_set.alias("words"), row_id.alias("row"))
    with input_sized_partitions(texts):
        word_sets = materialize(word_sets)
        frequent_words = materialize(
            word_sets.select("subreddit", explode("words").alias("word"))
            .groupBy("subreddit", "word")
            .count()
            .filter(col("count") >= min_texts)
        )
    is_short = size("words") <= SHORT_TEXT_WORDS
    pruned_sets = _filter_frequent_words(word_sets.filter(~is_short), frequent_words)
    following_words = F.slice("words", col("position") + 2, size("words"))
    n_partitions = portions(word_sets, size("words") / 2 * (size("words") - 1))
    pairs = (
        word_sets.filter(is_short)
        .withColumn("copies", lit(1))
        .unionByName(pruned_sets, allowMissingColumns=True)
        .repartitionByRange(n_partitions, "subreddit", F.hash("words"), "row")
        .select("*", posexplode("words").alias("position", "word_a"))
        .select(
            "subreddit", "copies", "word_a", explode(following_words).alias("word_b")
        )
        .groupBy("subreddit", "word_a", "word_b")
        .agg(F.sum("copies").alias("texts"))
        .filter(col("texts") >= min_texts)
    )
    for side in "ab":
        doc_frequencies = frequent_words.toDF(
            "subreddit", f"word_{side}", f"texts_{side}"
        )
        pairs = pairs.join(doc_frequencies, ["subreddit", f"word_{side}"])
    pairs = pairs.select("subreddit", "word_a", "word_b", "texts", "texts_a", "texts_b")
    with shared_among(texts.sparkSession, n_partitions):
        return materialize(pairs)


def _filter_frequent_words(
    word_sets: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """Drop rare words. This is lossless because a pair is never more frequent than either word."""
    distinct_sets = word_sets.groupBy("subreddit", "words").agg(
        count("*").alias("copies")
    )
    text_key = sha2(to_json("words"), 256).alias("text_key")
    return (
        distinct_sets.select("subreddit", "copies", "words", text_key)
        .select("subreddit", "copies", "text_key", explode("words").alias("word"))
        .join(frequent_words, ["subreddit", "word"], "left_semi")
        .groupBy("subreddit", "copies", "text_key")
        .agg(sort_array(collect_list("word")).alias("words"))
        .drop("text_key")
    )
