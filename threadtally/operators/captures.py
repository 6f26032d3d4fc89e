"""Deduplicate captures and transform them into posts, fact rows and distinct texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit

from threadtally.functions.dates import days_of_week, utc_date, utc_week
from threadtally.functions.posts import BOT_NAME, is_bot
from threadtally.modes import MODES, PostMode
from threadtally.operators.ranking import first_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import shuffle_if_large

WEEKLY_KEYS = ("subreddit", "week_start")
FILE_KEYS = ("subreddit", "file_week")


def get_latest_captures(captures: DataFrame, *group_keys: str) -> DataFrame:
    """Return the most recently retrieved capture per id and optional ``group_keys``."""
    return first_per_group(captures, ["id", *group_keys], [desc("retrieved_utc")])


def filter_latest_captures(captures: DataFrame, condition: Column) -> DataFrame:
    """Return the latest captures that match ``condition``, without shuffling unrelated posts.

    A later capture can change whether a post matches, so filtering before deduplication would be
    incorrect. Instead, the predicate is pushed down to a scan that finds the candidate ids.
    """
    candidate_ids = shuffle_if_large(
        materialize(captures.filter(condition).select("id").distinct())
    )
    return get_latest_captures(captures.join(candidate_ids, "id", "left_semi")).filter(
        condition
    )


def exclude_bot_posts(posts: DataFrame, bot_name: str = BOT_NAME) -> DataFrame:
    """Filter out posts by the moderation bot. Posts without an author are kept."""
    return posts.filter(~is_bot("author", bot_name))


def with_week(posts: DataFrame) -> DataFrame:
    """Add ``week_start``, the Sunday of the UTC week in which each post was created."""
    return posts.withColumn("week_start", utc_week("created_utc"))


def to_fact_rows(posts: DataFrame, mode: PostMode, *extra_columns: str) -> DataFrame:
    """Project posts to the fact table schema, replacing the creation timestamp with a date."""
    date = utc_date("created_utc").alias(mode.date_column)
    return posts.select("subreddit", *mode.fact_fields, date, *extra_columns)


def deduplicate_texts(
    posts: DataFrame, text_column: str, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate identical texts within each group, keeping the earliest ``created_utc``."""
    return posts.groupBy(*keys, text_column).agg(
        F.min("created_utc").alias("created_utc")
    )


def explode_week_days(weeks: DataFrame, mode: PostMode) -> DataFrame:
    """Explode each distinct row's ``week_start`` into seven days in the mode's date column."""
    days = explode(days_of_week("week_start"))
    return weeks.distinct().withColumn(mode.date_column, days).drop("week_start")


def union_modes(build_df: Callable[[PostMode], DataFrame]) -> DataFrame:
    """Union the submission and comment rows, tagging each with its ``post_mode``."""
    mode_dfs = [
        build_df(mode).select(lit(mode.name).alias("post_mode"), "*") for mode in MODES
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), mode_dfs
    )
