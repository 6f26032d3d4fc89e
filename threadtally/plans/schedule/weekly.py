"""Pipeline from raw JSON lines to the lake, fact and count tables, for one or more weeks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from threadtally.intervals import Interval, WeeklyScope
from threadtally.modes import MODES, PostMode, fields_schema, get_mode
from threadtally.operators.captures import to_fact_rows, union_modes, explode_week_days
from threadtally.operators.lexicon import Lexicon
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.summaries import join_summary
from threadtally.plans.ingest.lake import ingest_lines
from threadtally.plans.wordcounts.daily import store_wordcounts
from threadtally.sources.inputs import Inputs
from threadtally.sources.warehouse import Warehouse

# The first Sunday of the collection schedule, and the Sunday on which it ends.
SCHEDULE_START = "2022-03-06"
SCHEDULE_END = "2022-05-01"


def run_weeks(
    lines: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    mode: PostMode,
    weeks: WeeklyScope,
) -> None:
    """Overwrite the given weeks in the mode's lake, then in its fact and count tables.

    All weeks are processed in one job, with the same result as single-week runs in any order.
    A post whose lines disagree on its week is therefore kept in each of those weeks. Every stage
    is idempotent, so an interrupted run can be resumed by rerunning it.
    """
    if weeks.subreddits:
        lines = lines.filter(col("subreddit").isin(*weeks.subreddits))
    lake = ingest_lines(lines, warehouse, mode, weeks)
    replace_weeks(lake.read(), lexicon, warehouse, mode, weeks)


def replace_weeks(
    posts: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    mode: PostMode,
    weeks: WeeklyScope,
) -> None:
    """Overwrite the weeks' facts and counts from ``posts``, which must have ``week_start``."""
    posts = posts.filter(weeks.contain("week_start"))
    batches = weeks.as_rows(warehouse.spark)
    facts = warehouse.facts(mode)
    run_concurrently(
        warehouse.spark,
        lambda: facts.replace(
            explode_week_days(batches, mode), to_fact_rows(posts, mode), repeatable=True
        ),
        lambda: store_wordcounts(
            posts, batches, lexicon, warehouse.wordcounts(mode), mode
        ),
    )


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddits: Sequence[str] = (),
    mode: str = "submission",
    start: str = "2022-03-13T00:00:00+00:00",
    end: str = "2022-03-20T00:00:00+00:00",
) -> DataFrame:
    """Run one week end to end for the given subreddits (all by default).

    The week's lake files are registered as a separate external table to avoid name collisions
    between runs of different weeks. Returns the run's counts joined with each day's fact row count.
    """
    post_mode = get_mode(mode)
    weeks = WeeklyScope(Interval.parse(start, end).sundays(), subreddits)
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    run_weeks(
        inputs.raw("archive_lines"), inputs.lexicon(), warehouse, post_mode, weeks
    )
    _register_weekly_tables(warehouse, post_mode, weeks)

    day_keys = ["subreddit", post_mode.date_column]
    facts, counts = _read_run_output(warehouse, post_mode, weeks)
    return join_summary(
        counts, facts.groupBy(*day_keys).agg(count("*").alias("day_posts")), day_keys
    )


def backfill_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: str = SCHEDULE_START,
    end: str = SCHEDULE_END,
) -> DataFrame:
    """Backfill every week from ``start`` up to ``end``, for all subreddits and both modes.

    Returns daily totals of fact rows, distinct counted terms and term occurrences.
    """
    weeks = WeeklyScope(Interval.parse(start, end).sundays())
    inputs, warehouse = Inputs(spark, data_dir), warehouse or Warehouse.scratch(spark)
    run = partial(run_weeks, inputs.raw("archive_lines"), inputs.lexicon(), warehouse)
    run_concurrently(spark, *[partial(run, mode, weeks) for mode in MODES])
    summary = union_modes(lambda mode: _summarize_by_day(warehouse, mode, weeks))
    return summary.select(
        "subreddit", "post_mode", "post_date", "posts", "terms", "occurrences"
    )


def _register_weekly_tables(
    warehouse: Warehouse, mode: PostMode, weeks: WeeklyScope
) -> None:
    schema = f"{fields_schema(mode.fields)}, subreddit STRING"
    for sunday in weeks.sundays:
        location = warehouse.lake(mode).partition_location(sunday)
        warehouse.point(
            f"{mode.name}_week_{sunday:%Y%m%d}", location, schema, ["subreddit"]
        )


def _read_run_output(
    warehouse: Warehouse, mode: PostMode, weeks: WeeklyScope
) -> list[DataFrame]:
    """Read the run's rows from the fact and count tables without scanning other days."""
    tables = warehouse.facts(mode), warehouse.wordcounts(mode)
    return [
        table.read().filter(weeks.contain_day(mode.date_column)) for table in tables
    ]


def _summarize_by_day(
    warehouse: Warehouse, mode: PostMode, weeks: WeeklyScope
) -> DataFrame:
    day_keys = ["subreddit", mode.date_column]
    facts, counts = _read_run_output(warehouse, mode, weeks)
    posts = facts.groupBy(*day_keys).agg(count("*").alias("posts"))
    terms = counts.groupBy(*day_keys).agg(
        count("*").alias("terms"), F.sum("wordcount").alias("occurrences")
    )
    return (
        posts.join(terms, day_keys, "left")
        .fillna(0)
        .withColumnRenamed(mode.date_column, "post_date")
    )
