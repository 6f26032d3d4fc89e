"""Weekly vocabularies, daily term counts and count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from threadtally.functions.dates import utc_date
from threadtally.modes import SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, explode_week_days, with_week
from threadtally.operators.count_vectors import decode_vectors, encode_vectors
from threadtally.operators.portions import (
    materialize_if_large,
    repartition_if_large,
    input_sized_partitions,
)
from threadtally.operators.reuse import materialize
from threadtally.operators.term_counts import (
    DEFAULT_COUNT_CONFIG,
    TermCountConfig,
    build_indexed_vocabulary,
    vocabulary,
    count_weekly_terms,
    extract_weekly_terms,
)
from threadtally.sources.inputs import Inputs
from threadtally.sources.warehouse import Warehouse

_VOCABULARY_SCHEMA = "subreddit STRING, term_index INT, word STRING, week_start DATE"


def weekly_vocabulary(
    spark: SparkSession, data_dir: str, rules: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Fit each subreddit's weekly vocabulary of title terms, indexed by descending frequency."""
    counts = count_weekly_terms(_weekly_title_terms(Inputs(spark, data_dir), rules))
    return build_indexed_vocabulary(counts, rules).selectExpr(
        *WEEKLY_KEYS, "word", "texts AS titles", "occurrences", "term_index"
    )


def daily_count_vectors(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> DataFrame:
    """Build a sparse count vector per subreddit and day using that week's vocabulary.

    Writes the indexed vocabularies, then uses the stored copy to decode the vectors into per-word
    rows for the word count table. Every week that has a post is overwritten, so a week whose
    vocabulary has become empty is cleared.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = count_weekly_terms(_weekly_title_terms(inputs, rules))
    weeks = with_week(inputs.posts(SUBMISSION)).select(*WEEKLY_KEYS).distinct()
    vocab_table = warehouse.table(
        "vocabularies", _VOCABULARY_SCHEMA, ["week_start"], ["subreddit"]
    )
    counts_table = warehouse.wordcounts(SUBMISSION)
    with input_sized_partitions(weeks):
        indexed_vocab = materialize(build_indexed_vocabulary(counts, rules))
        vocab_table.replace(weeks, indexed_vocab, repeatable=True)

        vectors = materialize(encode_vectors(indexed_vocab, "submission_date"))
        decoded = decode_vectors(vectors, vocab_table.read(), "submission_date")
        counts_table.replace(
            explode_week_days(weeks, SUBMISSION), decoded, repeatable=True
        )
    return vectors


def daily_term_counts(
    spark: SparkSession, data_dir: str, rules: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Count every title term per subreddit and day, without filtering by a vocabulary.

    This is the long-format equivalent of ``daily_term_bag`` and scales to any daily volume.
    """
    counts = _daily_terms(Inputs(spark, data_dir), rules)
    return counts.filter(col("word").isNotNull()).drop("titles")


def daily_term_bag(
    spark: SparkSession, data_dir: str, rules: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Collect title terms into one sorted array per subreddit and day, including duplicates.

    Terms are pre-aggregated and expanded only in the last step, so the task for a day receives
    each distinct term once. The resulting array must still fit in a single row; for days that
    exceed that limit, use ``daily_term_counts``.
    """
    term_struct = when(col("word").isNotNull(), struct("word", "wordcount"))
    repeated_terms = transform(
        sort_array(collect_list(term_struct)),
        lambda term: array_repeat(term.word, term.wordcount.cast("int")),
    )
    daily_keys = ["subreddit", "submission_date"]
    return (
        repartition_if_large(_daily_terms(Inputs(spark, data_dir), rules), daily_keys)
        .groupBy(*daily_keys)
        .agg(
            F.sum("titles").alias("titles"),
            coalesce(F.sum(term_struct.wordcount), lit(0)).alias("term_count"),
            flatten(repeated_terms).alias("terms"),
        )
    )


def previous_vocabulary_coverage(
    spark: SparkSession, data_dir: str, rules: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Compute the share of weekly term occurrences covered by the previous week's vocabulary."""
    join_keys = [*WEEKLY_KEYS, "word"]
    counts = count_weekly_terms(_weekly_title_terms(Inputs(spark, data_dir), rules))
    with input_sized_partitions(counts):
        counts = materialize(counts.drop("day_counts"))
    current_vocab = vocabulary(counts, rules).select(*join_keys)
    previous_vocab = current_vocab.withColumn("week_start", date_add("week_start", 7))
    in_previous_vocab = col("reused").isNotNull()
    covered = F.sum(when(in_previous_vocab, col("occurrences")).otherwise(0))
    return (
        counts.join(current_vocab.withColumn("fitted", lit(True)), join_keys, "left")
        .join(previous_vocab.withColumn("reused", lit(True)), join_keys, "left")
        .groupBy(*WEEKLY_KEYS)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            covered.alias("covered"),
            (covered / F.sum("occurrences")).alias("coverage"),
            count_if(col("fitted") & ~in_previous_vocab).alias("new_terms"),
        )
    )


def _weekly_title_terms(inputs: Inputs, rules: TermCountConfig) -> DataFrame:
    return extract_weekly_terms(
        inputs.posts(SUBMISSION), SUBMISSION, inputs.lexicon(), rules
    )


def _daily_terms(inputs: Inputs, rules: TermCountConfig) -> DataFrame:
    """Count terms per day. A title is counted on its first term, or on null if it has none."""
    return materialize_if_large(
        _weekly_title_terms(inputs, rules)
        .withColumn("submission_date", utc_date("created_utc"))
        .select("*", posexplode_outer("terms").alias("position", "word"))
        .groupBy("subreddit", "submission_date", "word")
        .agg(
            count("*").alias("wordcount"),
            count_if(coalesce("position", lit(0)) == 0).alias("titles"),
        )
    )
