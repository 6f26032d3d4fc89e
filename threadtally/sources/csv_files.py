"""Write posts to CSV losslessly, and parse and validate ingested CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, size, when

from threadtally.functions import csv_text
from threadtally.modes import FIELD_TYPES, MODES, PostMode, fields_schema
from threadtally.operators.reuse import with_column_no_pushdown
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

# RFC 4180: quotes are doubled, backslashes are literal, and whitespace is preserved. Multiline
# CSV files aren't splittable, so the number of records per file is capped instead.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def csv_table(warehouse: Warehouse, mode: PostMode) -> Table:
    """Return the mode's CSV table, partitioned by week and subreddit, with a header per file."""
    schema = f"{fields_schema(mode.fields)}, file_week DATE, subreddit STRING"
    partition_by = ["file_week", "subreddit"]
    name = f"{mode.name}_csv"
    return warehouse.table(
        name, schema, partition_by, file_format="csv", options=CSV_OPTIONS
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add the ``reason`` for skipping an entire file; null for files that should be converted."""
    wrong_suffix = ~col("file_name").endswith(".csv")
    unknown_mode = ~col("post_mode").isin(*[mode.name for mode in MODES])
    reason = when(wrong_suffix, "wrong_suffix").when(unknown_mode, "unknown_mode")
    return files.withColumn("reason", reason)


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-header ``record``, with its number and ``fields``."""
    numbered = posexplode(csv_text.records("csv_text")).alias("record_number", "record")
    records = (
        files.select("*", numbered).drop("csv_text").filter(col("record_number") > 0)
    )
    return with_column_no_pushdown(records, "fields", csv_text.fields("record"))


def validate_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with its post fields and rejection ``reason`` (null if valid).

    Fields are cast to their declared types, since schema inference would parse the id ``12e3`` as
    a number. The raw ``record`` text is retained only for rejected rows.
    """
    reason = (
        when(csv_text.has_unclosed_quote("record"), "unclosed_quote")
        .when(size("fields") != size(field_names()), "field_count")
        .when(~_get_field("created_utc").rlike(r"\A\d{1,10}\z"), "bad_time")
    )
    typed_cols = {
        name: (
            csv_text.parse_integer(_get_field(name))
            if dtype == "BIGINT"
            else _get_field(name)
        )
        for name, dtype in FIELD_TYPES.items()
    }
    validated = (
        split_records(files)
        .withColumns({**typed_cols, "reason": reason})
        .drop("fields")
    )
    return validated.withColumn(
        "record", when(col("reason").isNotNull(), col("record"))
    )


def field_names() -> Column:
    """Return the ordered field names expected for the row's ``post_mode``."""
    return coalesce(*[when(_is_mode(mode), lit(list(mode.fields))) for mode in MODES])


def _is_mode(mode: PostMode) -> Column:
    return col("post_mode") == mode.name


def _get_field(name: str) -> Column:
    modes = [mode for mode in MODES if name in mode.fields]
    return get(
        "fields", coalesce(*[when(_is_mode(m), m.fields.index(name)) for m in modes])
    )
