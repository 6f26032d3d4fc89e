"""Incremental word counts over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    size,
)

from threadtally.functions.dates import DAY, HOUR, floor_seconds, utc_date
from threadtally.operators.captures import exclude_bot_posts
from threadtally.operators.portions import portions
from threadtally.operators.reuse import materialize
from threadtally.sources.inputs import Inputs
from threadtally.sources.merges import (
    increment_idempotently,
    read_matching_rows,
    filter_new_rows,
)
from threadtally.sources.warehouse import Warehouse
from threadtally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

WINDOW_SECONDS = DAY
SLIDE_SECONDS = 6 * HOUR

_WINDOW_WORD_KEYS = ("subreddit", "window_start_utc", "word")
_CAPTURES_SCHEMA = (
    "id STRING, retrieved_utc BIGINT, subreddit STRING, slide_utc BIGINT, words ARRAY<STRING>,"
    " day DATE"
)
_WINDOWS_SCHEMA = (
    "subreddit STRING, window_start_utc BIGINT, word STRING, comment_posts BIGINT,"
    " batch_id BIGINT, day DATE"
)


def stream_sliding_word_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_comments: int = 3,
) -> DataFrame:
    """Count the comments containing each word in 24-hour windows that slide every six hours.

    A comment counts once per distinct word across all of its captures. Each micro-batch applies
    a delta: its comments' current contribution minus that of their previously processed captures.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    captures_table = warehouse.table("comment_words", _CAPTURES_SCHEMA, ["day"])
    counts_table = warehouse.table("sliding_word_counts", _WINDOWS_SCHEMA, ["day"])
    lexicon = inputs.lexicon()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        unprocessed_df = filter_new_rows(
            captures_table, batch_df.distinct(), ["id", "retrieved_utc", "day"]
        )
        new_df = materialize(lexicon.with_words(unprocessed_df, "body").drop("body"))
        lookup_days = explode(array(date_sub("day", 1), "day", date_add("day", 1)))
        existing_df = read_matching_rows(
            captures_table, new_df.withColumn("day", lookup_days), ["id", "day"]
        )
        captures_df = new_df.unionByName(existing_df)
        num_partitions = portions(
            captures_df, size("words") * (WINDOW_SECONDS // SLIDE_SECONDS)
        )
        deltas_df = _compute_window_ranges(captures_df, 1, num_partitions).union(
            _compute_window_ranges(existing_df, -1, num_partitions)
        )
        # Append the captures last: that table determines which rows a retried batch treats as new.
        increment_idempotently(
            counts_table,
            _aggregate_window_totals(deltas_df, num_partitions),
            "comment_posts",
            batch_id,
        )
        captures_table.append(new_df)

    comments_df = exclude_bot_posts(read_stream(inputs, "lake_comments", pace)).select(
        "id",
        "retrieved_utc",
        "subreddit",
        floor_seconds("created_utc", SLIDE_SECONDS).alias("slide_utc"),
        "body",
        utc_date("created_utc").alias("day"),
    )
    run_stream(comments_df, merge_batch, warehouse, "sliding_word_counts", pace)
    frequent_words_df = counts_table.read().filter(col("comment_posts") >= min_comments)
    return frequent_words_df.select(*_WINDOW_WORD_KEYS, "comment_posts")


def _compute_window_ranges(
    captures_df: DataFrame, weight: int, num_partitions: int
) -> DataFrame:
    """Return the range of windows containing each word occurrence.

    Windows containing an earlier occurrence of the word in the same comment are excluded.
    """
    slide = col("slide_utc")
    previous_slide = lag(slide).over(
        Window.partitionBy("id", "word", "subreddit").orderBy(slide)
    )
    first_window = greatest(slide - WINDOW_SECONDS, previous_slide) + SLIDE_SECONDS
    occurrences_df = (
        captures_df.repartition(num_partitions, "id")
        .select("id", explode("words").alias("word"), "subreddit", slide)
        .distinct()
    )
    return occurrences_df.withColumns(
        {"first_window": first_window, "weight": lit(weight)}
    )


def _aggregate_window_totals(ranges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Sum weights per subreddit, window and word, pre-aggregating ranges before exploding them.

    Pre-aggregation leaves even the most frequent word with only a few rows per slide, so all of
    its rows fit in one partition.
    """
    window_starts = sequence("first_window", "slide_utc", lit(SLIDE_SECONDS))
    return (
        ranges_df.groupBy("subreddit", "word", "first_window", "slide_utc")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
        .repartition(num_partitions, "subreddit", "word")
        .withColumn("window_start_utc", explode(window_starts))
        .groupBy(*_WINDOW_WORD_KEYS)
        .agg(F.sum("weight").alias("comment_posts"))
        .withColumn("day", utc_date("window_start_utc"))
    )
