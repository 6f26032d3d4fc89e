"""Top, trending and distinctive terms per subreddit, and weekly term distribution drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc, log, when

from threadtally.functions.dates import floor_to_sunday
from threadtally.functions.text import PHRASE_SEPARATOR
from threadtally.operators.captures import WEEKLY_KEYS
from threadtally.operators.ranking import top_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.plans.trends.counts import TERM_KEYS, day_counts, week_over_week
from threadtally.sources.inputs import Inputs


def top_terms_by_day(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top words and word pairs per subreddit and day, with their share of the total."""
    group_keys = ["subreddit", "submission_date", "term_kind"]
    term_kind = when(col("word").contains(PHRASE_SEPARATOR), "pair").otherwise("word")
    counts = day_counts(Inputs(spark, data_dir)).withColumn("term_kind", term_kind)
    totals = counts.groupBy(*group_keys).agg(F.sum("wordcount").alias("total"))
    top_terms = top_per_group(
        counts, group_keys, [desc("wordcount"), "word"], size, "term_rank"
    )
    return top_terms.join(totals, group_keys).selectExpr(
        *group_keys, "term_rank", "word", "wordcount", "wordcount / total AS share"
    )


def trending_terms(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the terms with the highest week-over-week growth in each subreddit.

    ``growth`` uses add-one smoothing so that it is defined for new terms. A week is skipped if the
    previous week has no counts, since every term would appear new.
    """
    inputs = Inputs(spark, data_dir)
    comparable_weeks = (
        inputs.table("stored_wordcounts")
        .filter(col("wordcount") > 0)
        .select(
            "subreddit",
            date_add(floor_to_sunday("submission_date"), 7).alias("week_start"),
        )
        .distinct()
    )
    rising_terms = (
        week_over_week(inputs)
        .filter("week_count > previous_count")
        .withColumn("growth", (col("week_count") + 1) / (col("previous_count") + 1))
    )
    order_by = [desc("growth"), desc("week_count"), "word"]
    return (
        top_per_group(rising_terms, WEEKLY_KEYS, order_by, size, "term_rank")
        .join(comparable_weeks, list(WEEKLY_KEYS))
        .select(
            *WEEKLY_KEYS, "term_rank", "word", "week_count", "previous_count", "growth"
        )
    )


def distinctive_terms(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return each subreddit's top terms by TF-IDF, treating subreddits as documents."""
    inputs = Inputs(spark, data_dir)
    positive_counts = inputs.table("stored_wordcounts").filter(col("wordcount") > 0)
    num_subreddits = positive_counts.select("subreddit").distinct().count()
    totals = (
        day_counts(inputs).groupBy(*TERM_KEYS).agg(F.sum("wordcount").alias("total"))
    )
    doc_freq = totals.groupBy("word").agg(count("total").alias("subreddits"))
    scored = (
        totals.join(doc_freq, "word")
        .filter(col("subreddits") < num_subreddits)
        .withColumn("score", col("total") * log(num_subreddits / col("subreddits")))
    )
    # Round so that scores differing only by floating-point error tie, then break ties by word.
    order_by = [F.round("score", 6).desc(), "word"]
    top_terms = top_per_group(scored, ["subreddit"], order_by, size, "term_rank")
    return top_terms.select(
        "subreddit", "term_rank", "word", "total", "subreddits", "score"
    )


def weekly_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the week-over-week drift in each subreddit's term distribution.

    ``jaccard`` is the Jaccard similarity of the two term sets. ``drift`` is the total variation
    distance between the distributions, from 0 (identical) to 1 (disjoint).
    """
    terms = materialize(week_over_week(Inputs(spark, data_dir)))
    current = col("week_count")
    previous = col("previous_count")
    totals = (
        terms.groupBy(*WEEKLY_KEYS)
        .agg(F.sum(current).alias("total"), F.sum(previous).alias("previous_total"))
        .filter("total > 0 AND previous_total > 0")
    )
    shared_count = count_if((current > 0) & (previous > 0))
    share_diff = F.abs(current / col("total") - previous / col("previous_total"))
    return (
        join_summary(terms, totals, WEEKLY_KEYS)
        .groupBy(*WEEKLY_KEYS)
        .agg(
            shared_count.alias("shared_terms"),
            count_if(previous == 0).alias("new_terms"),
            count_if(current == 0).alias("dropped_terms"),
            (shared_count / count("*")).alias("jaccard"),
            (F.sum(share_diff) / 2).alias("drift"),
        )
    )
