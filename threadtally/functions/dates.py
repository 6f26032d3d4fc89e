"""Helpers for UTC dates and Sunday-based weeks, using arithmetic to stay time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    next_day,
    pmod,
    substring,
    unix_date,
    when,
)

from threadtally.functions import ColumnOrName, as_column

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

_HOUR_AND_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_INSTANT = (
    rf"\A\d{{4}}-\d\d-\d\dT{_HOUR_AND_MINUTE}:[0-5]\d(Z|[+-]{_HOUR_AND_MINUTE})\z"
)


def floor_seconds(epoch_seconds: ColumnOrName, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    return as_column(epoch_seconds) - pmod(epoch_seconds, lit(step))


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(epoch_seconds) / DAY).cast("int"))


def utc_hour(epoch_seconds: ColumnOrName) -> Column:
    """Return the UTC hour of the day (0-23)."""
    return (pmod(epoch_seconds, lit(DAY)) / HOUR).cast("int")


def floor_to_sunday(day: ColumnOrName) -> Column:
    """Return the Sunday on or before a date."""
    return next_day(date_sub(day, 7), "Sunday")


def utc_week(epoch_seconds: ColumnOrName) -> Column:
    """Return the start date (Sunday) of the UTC week containing the timestamp."""
    return floor_to_sunday(utc_date(epoch_seconds))


def midnight_utc(day: ColumnOrName) -> Column:
    """Return midnight UTC on the given date as epoch seconds."""
    return unix_date(day).cast("bigint") * DAY


def days_of_week(week_start: ColumnOrName) -> Column:
    """Return an array of seven consecutive dates beginning on ``week_start``."""
    return array(*[date_add(week_start, offset) for offset in range(7)])


def in_week(epoch_seconds: ColumnOrName, week_start: ColumnOrName) -> Column:
    """Check whether a timestamp falls within the seven days beginning on ``week_start``."""
    return datediff(utc_date(epoch_seconds), week_start).between(0, 6)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` string, returning null for invalid dates."""
    return as_column(text).try_cast("date")


def iso_to_epoch(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` plus ``Z`` or an offset to epoch seconds; null if invalid."""

    def parse_part(position: int) -> Column:
        return coalesce(substring(text, position, 2).try_cast("int"), lit(0))

    midnight = midnight_utc(parse_date(substring(text, 1, 10)))
    seconds_of_day = parse_part(12) * HOUR + parse_part(15) * 60 + parse_part(18)
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    offset = sign * (parse_part(21) * HOUR + parse_part(24) * 60)
    return when(as_column(text).rlike(_ISO_INSTANT), midnight + seconds_of_day - offset)
