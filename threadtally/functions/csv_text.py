"""Parse CSV content stored in a string column.

Spark's CSV reader expects files and ``from_csv`` expects a single record. Neither handles a whole
file stored in a column, which must be split on line breaks outside quoted fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
)

from threadtally.functions import ColumnOrName, as_column

# All quantifiers are possessive, so matching runs in linear time without backtracking.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+"'
_UNQUOTED_TEXT = r"[^,\r\n]*+"
_FIELD = rf'(?:{_QUOTED_TEXT}|(?!")){_UNQUOTED_TEXT}'
_CLOSED_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?=[\r\n]|\z)"
_RECORD = rf"(?s)(?=[^\r\n])(?:{_CLOSED_RECORD}|.++)"


def records(text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping blank lines. An unclosed quote consumes the rest."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def has_unclosed_quote(record: ColumnOrName) -> Column:
    """Check whether a record ends inside a quoted field, as can happen in a truncated file."""
    return ~as_column(record).rlike(rf"\A{_CLOSED_RECORD}")


def fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return transform(raw_fields, _unquote)


def parse_integer(field: ColumnOrName) -> Column:
    """Parse a field as BIGINT, returning null unless it is a plain integer."""
    text = as_column(field)
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)
