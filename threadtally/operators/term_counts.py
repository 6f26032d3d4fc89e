"""Weekly vocabularies and daily term counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    inline,
    octet_length,
    posexplode,
    sort_array,
)

from threadtally.functions import ColumnOrName
from threadtally.functions.dates import utc_date
from threadtally.functions.posts import BOT_NAME
from threadtally.functions.text import drop_first
from threadtally.modes import PostMode
from threadtally.operators.captures import (
    WEEKLY_KEYS,
    deduplicate_texts,
    with_week,
    exclude_bot_posts,
)
from threadtally.operators.lexicon import Lexicon
from threadtally.operators.portions import (
    materialize_if_large,
    is_small_input,
    portions,
    input_sized_partitions,
)
from threadtally.operators.ranking import with_row_index
from threadtally.operators.reuse import materialize

# Approximate bytes of raw text per word remaining after cleaning.
_BYTES_PER_WORD = 8


@dataclass(frozen=True)
class TermCountConfig:
    """Configuration for term counting.

    Terms are n-grams of up to ``max_words`` words. A subreddit's weekly vocabulary contains the
    ``max_terms`` most frequent terms among those found in at least ``min_texts`` distinct texts.
    Posts whose author name contains ``bot_name`` are excluded.
    """

    max_words: int = 2
    min_texts: int = 3
    max_terms: int = 262_144
    bot_name: str = BOT_NAME


DEFAULT_COUNT_CONFIG = TermCountConfig()


def explode_terms(
    df: DataFrame,
    terms_col: ColumnOrName,
    keep_cols: Sequence[ColumnOrName],
    output_col: str = "word",
) -> DataFrame:
    """Explode ``terms_col`` into one row per element, retaining ``keep_cols``.

    The ``once`` column is true for exactly one occurrence of each term in an array. Counting it
    gives document frequency in the same aggregation as term frequency, whereas a distinct count
    would shuffle every (text, term) pair.
    """
    sorted_terms = df.select(*keep_cols, sort_array(terms_col).alias(output_col))
    keep_names = sorted_terms.columns[:-1]
    adjacent_pairs = inline(
        arrays_zip(output_col, drop_first(output_col).alias("_next"))
    )
    is_last_occurrence = ~col(output_col).eqNullSafe(col("_next"))
    return sorted_terms.select(*keep_names, adjacent_pairs).select(
        *keep_names, output_col, is_last_occurrence.alias("once")
    )


def extract_weekly_terms(
    posts: DataFrame,
    mode: PostMode,
    lexicon: Lexicon,
    config: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> DataFrame:
    """Extract ``terms`` from non-bot posts, deduplicating texts per subreddit and week.

    ``created_utc`` is the time of the text's first occurrence in that week.

    Unless the input is small, texts are first repartitioned by estimated term count. Range
    partitioning keeps a week's texts together, so partial aggregation reduces the next shuffle.
    """
    non_bot_posts = with_week(exclude_bot_posts(posts, config.bot_name))
    texts = deduplicate_texts(non_bot_posts, mode.text_column, WEEKLY_KEYS)
    if not is_small_input(posts):
        with input_sized_partitions(posts):
            texts = materialize(texts)
        estimated_terms = (
            octet_length(mode.text_column) / _BYTES_PER_WORD * config.max_words
        )
        texts = texts.repartitionByRange(
            portions(texts, estimated_terms), *WEEKLY_KEYS, F.hash(mode.text_column)
        )
    return lexicon.with_terms(texts, mode.text_column, config.max_words)


def count_weekly_terms(texts: DataFrame) -> DataFrame:
    """Compute ``texts``, ``occurrences`` and ``day_counts`` per subreddit, week and ``word``.

    Storing the seven daily counts in an array lets one aggregation serve both the weekly threshold
    and the daily output, without joining the counts back to a vocabulary.
    """
    day_offset = datediff(utc_date("created_utc"), "week_start").alias("day")
    return (
        explode_terms(texts, "terms", [*WEEKLY_KEYS, day_offset])
        .groupBy(*WEEKLY_KEYS, "word")
        .agg(
            count_if("once").alias("texts"),
            count("*").alias("occurrences"),
            array(*[count_if(col("day") == n) for n in range(7)]).alias("day_counts"),
        )
    )


def vocabulary(
    counts: DataFrame, config: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Filter the output of ``count_weekly_terms`` to the terms in each week's vocabulary.

    Ranking is expensive, so it is skipped unless a vocabulary exceeds ``max_terms``.
    """
    with input_sized_partitions(counts):
        frequent_terms = materialize(counts.filter(col("texts") >= config.min_texts))
        if (
            frequent_terms.groupBy(*WEEKLY_KEYS)
            .count()
            .filter(col("count") > config.max_terms)
            .isEmpty()
        ):
            return frequent_terms
        return _select_top_terms(frequent_terms, config).drop("term_index")


def build_indexed_vocabulary(
    counts: DataFrame, config: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Like ``vocabulary``, with a 0-based ``term_index`` by descending occurrences, then word."""
    with input_sized_partitions(counts):
        frequent_terms = materialize_if_large(
            counts.filter(col("texts") >= config.min_texts)
        )
        return _select_top_terms(frequent_terms, config)


def explode_day_counts(counts: DataFrame, date_col: str) -> DataFrame:
    """Explode ``day_counts`` into one row per day with a nonzero ``wordcount``."""
    exploded = counts.select("*", posexplode("day_counts").alias("_day", "wordcount"))
    daily_counts = exploded.withColumn(date_col, date_add("week_start", "_day"))
    return daily_counts.filter(col("wordcount") > 0).drop("day_counts", "_day")


def daily_wordcounts(
    posts: DataFrame,
    mode: PostMode,
    lexicon: Lexicon,
    config: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> DataFrame:
    """Count the daily occurrences of each term in a subreddit's weekly vocabulary."""
    weekly_counts = vocabulary(
        count_weekly_terms(extract_weekly_terms(posts, mode, lexicon, config)), config
    )
    daily_counts = explode_day_counts(weekly_counts, mode.date_column)
    return daily_counts.select("subreddit", "word", "wordcount", mode.date_column)


def _select_top_terms(frequent_terms: DataFrame, config: TermCountConfig) -> DataFrame:
    ranked = with_row_index(
        frequent_terms, WEEKLY_KEYS, [desc("occurrences"), "word"], "term_index"
    )
    top_terms = ranked.filter(col("term_index") < config.max_terms)
    return materialize_if_large(
        top_terms.withColumn("term_index", col("term_index").cast("int"))
    )
