"""Retry scheduled weeks that did not complete successfully."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    datediff,
    lit,
    max_by,
)

from threadtally.functions.dates import floor_to_sunday
from threadtally.intervals import Interval, WeeklyScope
from threadtally.modes import SUBMISSION, PostMode
from threadtally.operators.captures import filter_latest_captures, with_week
from threadtally.operators.reuse import materialize
from threadtally.plans.loads.upkeep import get_or_seed_tables
from threadtally.plans.schedule.weekly import (
    SCHEDULE_END,
    SCHEDULE_START,
    replace_weeks,
)
from threadtally.sources.inputs import SCHEMAS, Inputs
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

SUCCESS = "success"


def resume_unfinished_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: str = SCHEDULE_START,
    end: str = SCHEDULE_END,
) -> DataFrame:
    """Rebuild the facts and counts of scheduled weeks whose latest attempt did not succeed.

    Success is recorded only after both tables are written, so an interrupted run leaves its weeks
    pending and rerunning after a complete run is a no-op. Returns the fact table, with ``redone``
    flagging the rows of the weeks that this run replaced.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    facts, _ = get_or_seed_tables(inputs, warehouse)
    attempts = attempts_table(warehouse)
    if inputs.has("schedule_runs"):
        attempts.seed(inputs.table("schedule_runs"))

    weeks = WeeklyScope(
        find_pending_weeks(attempts.read(), SUBMISSION, Interval.parse(start, end))
    )
    if weeks.sundays:
        is_pending = weeks.span.contains("created_utc") & weeks.contain("week_start")
        posts = filter_latest_captures(
            with_week(inputs.captures(SUBMISSION)), is_pending
        )
        replace_weeks(
            materialize(posts), inputs.lexicon(), warehouse, SUBMISSION, weeks
        )
        _record_success(attempts, SUBMISSION, weeks)
    return facts.read().withColumn(
        "redone", floor_to_sunday("submission_date").isin(*weeks.sundays)
    )


def attempts_table(warehouse: Warehouse) -> Table:
    """Return the table that logs weekly run attempts."""
    return warehouse.table("schedule_runs", SCHEMAS["schedule_runs"], ["post_mode"])


def find_pending_weeks(
    attempts: DataFrame, mode: PostMode, schedule: Interval
) -> list[date]:
    """Return the scheduled Sundays with no attempt, or whose latest attempt did not succeed."""
    sundays = schedule.sundays()
    latest_states = (
        attempts.filter(
            (col("post_mode") == mode.name) & col("week_start").isin(*sundays)
        )
        .groupBy("week_start")
        .agg(max_by("run_state", "attempt_id"))
    )
    state_by_week = dict(latest_states.collect())
    return [sunday for sunday in sundays if state_by_week.get(sunday) != SUCCESS]


def _record_success(attempts: Table, mode: PostMode, weeks: WeeklyScope) -> None:
    run_log = attempts.read()
    last_id = run_log.agg(F.max("attempt_id")).first()[0] or 0
    week_number = (datediff("week_start", lit(weeks.sundays[0])) / 7).cast("bigint") + 1
    latest_attempts = (
        run_log.filter(col("post_mode") == mode.name)
        .groupBy("week_start")
        .agg(F.max("try_number").alias("try_number"))
    )
    completed_weeks = weeks.as_rows(attempts.spark).join(
        latest_attempts, "week_start", "left"
    )
    attempts.append(
        completed_weeks.withColumns(
            {
                "attempt_id": last_id + week_number,
                "post_mode": lit(mode.name),
                "try_number": coalesce("try_number", lit(0)) + 1,
                "run_state": lit(SUCCESS),
                "started_at": current_timestamp(),
            }
        )
    )
