"""Jobs that expose the intermediate preprocessing stages of the word count pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    size,
    struct,
    when,
)

from threadtally.functions.dates import utc_date, utc_week
from threadtally.functions.posts import id_sort_keys, is_bot
from threadtally.functions.text import lower_case, normalized_tokens
from threadtally.modes import SUBMISSION
from threadtally.operators.captures import WEEKLY_KEYS, with_week, exclude_bot_posts
from threadtally.operators.term_counts import explode_terms
from threadtally.sources.inputs import Inputs


def dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest non-bot submission of each exact title per subreddit and week.

    ``copies`` is the number of posts with that title before deduplication.
    """
    posts = with_week(exclude_bot_posts(Inputs(spark, data_dir).posts(SUBMISSION)))
    titles = posts.groupBy("title", *WEEKLY_KEYS).agg(
        F.min(struct("created_utc", *id_sort_keys(), "author")).alias("first"),
        count("*").alias("copies"),
    )
    date_col = utc_date("first.created_utc").alias("submission_date")
    return titles.select(
        "first.id", *WEEKLY_KEYS, date_col, "title", "first.author", "copies"
    )


def title_terms(spark: SparkSession, data_dir: str, max_words: int = 2) -> DataFrame:
    """Extract the terms of each title, with a column for each intermediate stage."""
    inputs = Inputs(spark, data_dir)
    titles = inputs.posts(SUBMISSION).select("id", "title")
    stages = inputs.lexicon().with_stages(titles, "title", max_words)
    return stages.select("id", "tokens", "normalized", "lemmas", "words", "terms")


def title_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions remaining after each cleaning stage, per subreddit and week."""
    inputs = Inputs(spark, data_dir)
    state = struct(
        "title",
        "subreddit",
        utc_week("created_utc").alias("week_start"),
        is_bot().alias("bot"),
    )
    titles = (
        inputs.captures(SUBMISSION)
        .groupBy("id")
        .agg(
            count("*").alias("lake_rows"),
            max_by(state, "retrieved_utc").alias("latest"),
        )
        .select("lake_rows", "latest.*")
        .groupBy(*WEEKLY_KEYS, "bot", when(~col("bot"), col("title")).alias("title"))
        .agg(F.sum("lake_rows").alias("lake_rows"), count("*").alias("posts"))
    )
    return (
        inputs.lexicon()
        .with_words(titles, "title")
        .withColumn("words", size("words"))
        .groupBy(*WEEKLY_KEYS)
        .agg(
            F.sum("lake_rows").alias("lake_rows"),
            F.sum("posts").alias("posts"),
            F.sum(when(col("bot"), 0).otherwise(col("posts"))).alias("without_bots"),
            count_if(~col("bot")).alias("distinct_titles"),
            count_if(col("words") > 0).alias("titles_with_words"),
            F.sum("words").alias("word_occurrences"),
        )
    )


def lemma_dictionary_gaps(
    spark: SparkSession, data_dir: str, min_posts: int = 3
) -> DataFrame:
    """Return recurring tokens missing from both the lemma dictionary and the stop word list."""
    inputs = Inputs(spark, data_dir)
    posts = exclude_bot_posts(inputs.all_posts())
    tokens = (
        explode_terms(
            posts, normalized_tokens("post_text"), ["subreddit", "created_utc"], "token"
        )
        .groupBy("token")
        .agg(
            count_if("once").alias("posts"),
            count("*").alias("occurrences"),
            count_distinct("subreddit").alias("subreddits"),
            utc_date(F.min("created_utc")).alias("first_date"),
        )
        .filter(col("posts") >= min_posts)
    )
    known_words = inputs.lemma_forms().select(
        explode(array("form", "lemma")).alias("token")
    )
    stop_words = inputs.stop_words().select(lower_case("word").alias("token"))
    return tokens.join(known_words.unionByName(stop_words), "token", "left_anti")
