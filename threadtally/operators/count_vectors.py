"""Encode and decode daily term counts as sparse vectors over a weekly vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
)

from threadtally.functions.dates import floor_to_sunday
from threadtally.operators.captures import WEEKLY_KEYS
from threadtally.operators.term_counts import explode_day_counts


def encode_vectors(vocabulary: DataFrame, date_column: str) -> DataFrame:
    """Build one vector per subreddit and day, bounded by the indexed vocabulary's size limit."""
    vocabulary_sizes = vocabulary.groupBy(*WEEKLY_KEYS).agg(
        count("*").cast("int").alias("vocabulary_size")
    )
    entries = sort_array(collect_list(struct("term_index", "wordcount")))
    return (
        explode_day_counts(vocabulary, date_column)
        .groupBy(*WEEKLY_KEYS, date_column)
        .agg(
            entries.term_index.alias("term_indexes"),
            entries.wordcount.alias("term_counts"),
        )
        .join(vocabulary_sizes, list(WEEKLY_KEYS))
        .select(
            "subreddit", date_column, "vocabulary_size", "term_indexes", "term_counts"
        )
    )


def decode_vectors(
    vectors: DataFrame, vocabulary: DataFrame, date_column: str
) -> DataFrame:
    """Decode the vectors into rows of ``word`` and ``wordcount``.

    Counts are joined to the vocabulary on term index. Matching by array position would mislabel
    them whenever a day is missing a term.
    """
    entries = inline(arrays_zip("term_indexes", "term_counts")).alias(
        "term_index", "wordcount"
    )
    return (
        vectors.select("subreddit", date_column, entries)
        .withColumn("week_start", floor_to_sunday(date_column))
        .join(vocabulary, [*WEEKLY_KEYS, "term_index"])
        .select("subreddit", "word", "wordcount", date_column)
    )
