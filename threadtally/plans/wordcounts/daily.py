"""Compute daily term counts and refresh the count tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from threadtally.functions.dates import in_week, utc_week
from threadtally.intervals import ALL_BATCHES, BatchFilter
from threadtally.modes import COMMENT, MODES, SUBMISSION, PostMode, get_mode
from threadtally.operators.captures import (
    FILE_KEYS,
    union_modes,
    get_latest_captures,
    filter_latest_captures,
    explode_week_days,
    with_week,
)
from threadtally.operators.lexicon import Lexicon
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.portions import (
    repartition_if_large,
    portions,
    shared_among,
    input_sized_partitions,
)
from threadtally.operators.term_counts import (
    DEFAULT_COUNT_CONFIG,
    TermCountConfig,
    daily_wordcounts,
)
from threadtally.plans.loads.upkeep import get_or_seed_wordcounts
from threadtally.sources.inputs import Inputs, lake_table_name, read_parquet
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse


def store_wordcounts(
    posts: DataFrame,
    batches: DataFrame,
    lexicon: Lexicon,
    table: Table,
    mode: PostMode,
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> None:
    """Overwrite each ``subreddit`` and ``week_start`` in ``batches`` with counts from ``posts``.

    The delete and insert are a single operation, so counts are never duplicated.
    """
    counts = daily_wordcounts(posts, mode, lexicon, rules)
    with input_sized_partitions(posts):
        table.replace(explode_week_days(batches, mode), counts, repeatable=True)


def count_weekly_files(
    captures: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    mode: PostMode,
    chosen: BatchFilter = ALL_BATCHES,
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> Table:
    """Count each selected weekly file and overwrite its subreddit's seven days in the count table.

    A post created outside its file's week must not overwrite the whole week it belongs to. It is
    quarantined in a separate table, leaving that week's counts unchanged.
    """
    captures = captures.filter(chosen.files())
    batches = chosen.batches(captures, "file_week")
    in_range = in_week("created_utc", "file_week")
    posts = captures.filter(in_range)
    if {"id", "retrieved_utc"} <= set(posts.columns):
        posts = get_latest_captures(posts, *FILE_KEYS)
    schema = f"subreddit STRING, created_utc BIGINT, {mode.text_column} STRING, file_week DATE"
    quarantine = warehouse.table(f"{mode.name}_count_strays", schema, ["file_week"])
    files = batches.withColumnRenamed("week_start", "file_week")
    table = warehouse.wordcounts(mode)
    run_concurrently(
        warehouse.spark,
        lambda: store_wordcounts(posts, batches, lexicon, table, mode, rules),
        lambda: quarantine.replace(files, captures.filter(~in_range), repeatable=True),
    )
    return table


def count_parquet(
    path: str,
    lexicon: Lexicon,
    warehouse: Warehouse,
    subreddits: Sequence[str] = (),
    mode: str = "submission",
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
    start: str = "",
    end: str = "",
) -> DataFrame:
    """Count terms in a weekly Parquet file or directory and return the mode's count table.

    ``subreddits`` and the weeks from ``start`` up to ``end`` filter the input, or supply the values
    when the ``subreddit`` and ``file_week`` columns are missing. The week can be omitted if all
    posts fall in the same week.
    """
    post_mode = get_mode(mode)
    batch_filter = BatchFilter.parse(subreddits, start, end)
    dtypes = {
        "author": "string",
        "created_utc": "bigint",
        post_mode.text_column: "string",
    }
    posts = read_parquet(warehouse.spark, path, list(dtypes))
    posts = posts.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    if "subreddit" not in posts.columns:
        if len(subreddits) != 1:
            raise ValueError(
                f"{path} has no subreddit column, so name the one that it belongs to"
            )
        posts = posts.withColumn("subreddit", lit(subreddits[0]))
    if "file_week" not in posts.columns:
        posts = posts.withColumn("file_week", _infer_file_week(posts, batch_filter))
    return count_weekly_files(
        posts, lexicon, warehouse, post_mode, batch_filter, rules
    ).read()


def wordcount_by_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddits: Sequence[str] = (),
    mode: str = "submission",
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
    start: str = "",
    end: str = "",
) -> DataFrame:
    """Write daily counts of each week's frequent title words and word pairs to the count table.

    This is the main job. Bot posts are excluded and titles are deduplicated within each week, so
    that scheduled threads don't dominate the counts. The whole lake is read, so a post counts
    toward its creation week regardless of its source file. Pass ``subreddits``, or weeks from
    ``start`` up to ``end``, to recompute only those. Returns the count table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    post_mode = get_mode(mode)
    batch_filter = BatchFilter.parse(subreddits, start, end)
    columns = [
        "id",
        "retrieved_utc",
        "subreddit",
        "author",
        "created_utc",
        post_mode.text_column,
    ]
    captures = read_parquet(spark, inputs.path(lake_table_name(post_mode)), columns)
    posts = (
        filter_latest_captures(captures, batch_filter.posts())
        if batch_filter
        else get_latest_captures(captures)
    )
    table = warehouse.wordcounts(post_mode)
    batches = batch_filter.batches(with_week(posts), "week_start")
    store_wordcounts(posts, batches, inputs.lexicon(), table, post_mode, rules)
    return table.read()


def comment_wordcount_by_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddits: Sequence[str] = (),
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
    start: str = "",
    end: str = "",
) -> DataFrame:
    """Compute daily counts of each week's frequent words and word pairs in full comment bodies."""
    mode = COMMENT.name
    return wordcount_by_date(
        spark, data_dir, warehouse, subreddits, mode, rules, start, end
    )


def wordcount_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: TermCountConfig = DEFAULT_COUNT_CONFIG,
) -> DataFrame:
    """Recompute every week present in the lake and overwrite those weeks in the count table."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.posts(SUBMISSION)
    batches = ALL_BATCHES.batches(with_week(posts), "week_start")
    # Stored counts are sorted when they are copied or rewritten, and may outnumber the new rows.
    with shared_among(spark, portions(inputs.table("stored_wordcounts"), lit(1))):
        table = get_or_seed_wordcounts(inputs, warehouse or Warehouse.scratch(spark))
        store_wordcounts(posts, batches, inputs.lexicon(), table, SUBMISSION, rules)
    return table.read()


def union_daily_counts(
    spark: SparkSession, data_dir: str, rules: TermCountConfig = DEFAULT_COUNT_CONFIG
) -> DataFrame:
    """Return daily term counts for titles and comments in separate columns, plus their sum.

    Each mode has its own vocabulary, and out-of-vocabulary terms count as 0 for that mode.
    """
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()

    def count_terms(mode: PostMode) -> DataFrame:
        counts = daily_wordcounts(inputs.posts(mode), mode, lexicon, rules)
        return counts.withColumnRenamed(mode.date_column, "post_date")

    totals = {
        name: F.sum(when(col("post_mode") == mode.name, col("wordcount")).otherwise(0))
        for name, mode in [("title_count", SUBMISSION), ("comment_count", COMMENT)]
    }
    totals["wordcount"] = F.sum("wordcount")
    counts = dict(
        zip(
            MODES,
            run_concurrently(spark, *[partial(count_terms, mode) for mode in MODES]),
        )
    )
    group_keys = ["subreddit", "post_date", "word"]
    grouped = repartition_if_large(union_modes(counts.get), group_keys).groupBy(
        *group_keys
    )
    return grouped.agg(*[total.alias(name) for name, total in totals.items()])


def _infer_file_week(posts: DataFrame, chosen: BatchFilter) -> Column:
    """Infer each post's ``file_week`` for an input file that lacks the column."""
    created_week = utc_week("created_utc")
    if "week_start" in posts.columns:
        return col("week_start")
    if chosen.interval:
        sundays = chosen.interval.sundays()
        return least(greatest(created_week, lit(sundays[0])), lit(sundays[-1]))
    first, last = posts.agg(F.min(created_week), F.max(created_week)).first()
    if first != last:
        raise ValueError(
            f"The posts are of the weeks {first} to {last}; state which to count"
        )
    return lit(first).cast("date")
