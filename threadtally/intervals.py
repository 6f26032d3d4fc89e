"""Time ranges and batch filters used as job parameters."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

SUNDAY = 7
_MAX_DIGIT_SEARCHES = 10


@dataclass(frozen=True)
class Interval:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"The interval must end after it starts: {self}")

    def __str__(self) -> str:
        return f"{self.start:%Y%m%dT%H%M%SZ}-{self.end:%Y%m%dT%H%M%SZ}"

    @classmethod
    def parse(cls, start: str, end: str) -> Interval:
        """Parse two ISO 8601 dates or timestamps, assuming UTC when no offset is given."""
        return cls(parse_utc_instant(start), parse_utc_instant(end))

    def contains(self, epoch_column: str) -> Column:
        """Check whether the epoch seconds in ``epoch_column`` fall within the interval."""
        seconds = col(epoch_column)
        return (seconds >= int(self.start.timestamp())) & (
            seconds < int(self.end.timestamp())
        )

    def may_be_written_in(self, text_column: str) -> Column:
        """Build a prefilter that is false only if the text cannot contain in-range epoch seconds.

        Searching for a few timestamp prefixes avoids parsing most out-of-range documents.
        """
        first, last = int(self.start.timestamp()), int(self.end.timestamp()) - 1
        while last - first >= _MAX_DIGIT_SEARCHES:
            first, last = first // 10, last // 10
        if first <= 0:
            return lit(True)
        predicates = (
            col(text_column).contains(str(prefix)) for prefix in range(first, last + 1)
        )
        return reduce(operator.or_, predicates, lit(False))

    def days(self) -> list[date]:
        """List the UTC dates covered. Reject partial days, since tables are overwritten by day."""
        if self.start.time() != time.min or self.end.time() != time.min:
            raise ValueError(f"The interval must start and end at 00:00 UTC: {self}")
        return [
            self.start.date() + timedelta(days=n)
            for n in range((self.end - self.start).days)
        ]

    def sundays(self) -> list[date]:
        """List the week start dates. Reject partial weeks, since vocabularies are weekly."""
        if self.start.isoweekday() != SUNDAY or self.end.isoweekday() != SUNDAY:
            raise ValueError(f"The interval must start and end on a Sunday: {self}")
        return self.days()[::7]


@dataclass(frozen=True)
class WeeklyScope:
    """The weeks and subreddits that a run processes. Empty ``subreddits`` selects all."""

    sundays: Sequence[date]
    subreddits: Sequence[str] = ()

    @property
    def span(self) -> Interval:
        """The interval from the start of the first week to the end of the last."""
        return Interval.parse(
            str(min(self.sundays)), str(max(self.sundays) + timedelta(weeks=1))
        )

    def contain(self, week_column: str) -> Column:
        """Check whether a row's ``subreddit`` and week start date are in scope."""
        return col(week_column).isin(*self.sundays) & _subreddit_filter(self.subreddits)

    def contain_day(self, date_column: str) -> Column:
        """Check whether a row's ``subreddit`` and date are in scope."""
        days = [sunday + timedelta(days=n) for sunday in self.sundays for n in range(7)]
        return col(date_column).isin(*days) & _subreddit_filter(self.subreddits)

    def as_rows(
        self, spark: SparkSession, week_column: str = "week_start"
    ) -> DataFrame:
        """Create one row per week, or per week and ``subreddit`` if subreddits are specified."""
        return create_dates_df(spark, self.sundays, week_column, self.subreddits)


@dataclass(frozen=True)
class BatchFilter:
    """A filter on the (subreddit, week) batches a job processes. Unset fields match everything."""

    subreddits: Sequence[str] = ()
    interval: Interval | None = None

    @classmethod
    def parse(
        cls, subreddits: Sequence[str] = (), start: str = "", end: str = ""
    ) -> BatchFilter:
        """Select the weeks in ``[start, end)``. Omit ``end`` for one week, or both for all."""
        if not start and end:
            raise ValueError("An interval with an end needs a start")
        if not start:
            return cls(subreddits)
        end = end or (parse_utc_instant(start) + timedelta(weeks=1)).isoformat()
        return cls(subreddits, Interval.parse(start, end))

    def __bool__(self) -> bool:
        return bool(self.subreddits or self.interval)

    def files(self) -> Column:
        """Return a predicate on ``subreddit`` and ``file_week`` that supports pushdown."""
        if self.interval:
            return WeeklyScope(self.interval.sundays(), self.subreddits).contain(
                "file_week"
            )
        return _subreddit_filter(self.subreddits)

    def posts(self) -> Column:
        """Return a predicate on ``subreddit`` and ``created_utc`` that supports pushdown."""
        in_interval = (
            self.interval.contains("created_utc") if self.interval else lit(True)
        )
        return in_interval & _subreddit_filter(self.subreddits)

    def batches(self, df: DataFrame, week_column: str) -> DataFrame:
        """Return the distinct ``subreddit`` and ``week_start`` pairs of a filtered DataFrame.

        If both subreddits and an interval are set, empty batches are included so that their
        existing data is cleared.
        """
        if self.subreddits and self.interval:
            return WeeklyScope(self.interval.sundays(), self.subreddits).as_rows(
                df.sparkSession
            )
        return df.select("subreddit", col(week_column).alias("week_start")).distinct()


ALL_BATCHES = BatchFilter()


def create_dates_df(
    spark: SparkSession,
    dates: Sequence[date],
    date_column: str,
    subreddits: Sequence[str] = (),
) -> DataFrame:
    """Create one row per date, or per date and ``subreddit`` if subreddits are specified."""
    date_array = lit(list(dates)).cast("array<date>")
    df = spark.range(1, numPartitions=1).select(explode(date_array).alias(date_column))
    return (
        df.withColumn("subreddit", explode(lit(list(subreddits)))) if subreddits else df
    )


def parse_utc_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp to UTC, assuming UTC when no offset is given."""
    instant = datetime.fromisoformat(text)
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def _subreddit_filter(subreddits: Sequence[str]) -> Column:
    return col("subreddit").isin(*subreddits) if subreddits else lit(True)
