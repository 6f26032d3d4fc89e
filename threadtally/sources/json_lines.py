"""Parse, validate and store JSON Lines archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, when

from threadtally.functions.json_values import (
    extract_fields,
    parse_with_checksum,
    strict_cast,
    extract_complete_object,
)
from threadtally.functions.posts import is_post_id
from threadtally.modes import FIELD_TYPES, MODES, SUBMISSION
from threadtally.operators.ranking import first_per_group
from threadtally.operators.reuse import with_column_no_pushdown
from threadtally.session import configure_session
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

# Ten-digit epoch seconds cover dates up to 2286; longer values are millisecond timestamps.
MAX_EPOCH_SECONDS = 9_999_999_999

POST_KEY = ("id", "subreddit", "post_mode")
LINE_QUARANTINE_SCHEMA = (
    "line_id BIGINT, subreddit STRING, post_mode STRING, reason STRING, missing_keys STRING,"
    " json_text STRING, file_week DATE"
)


def with_json_object(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into ``object``; null unless it is exactly one complete JSON object."""
    configure_session(df.sparkSession)
    parsed = with_column_no_pushdown(df, "_framed", parse_with_checksum(text_col))
    return with_column_no_pushdown(
        parsed, "object", extract_complete_object("_framed", text_col)
    ).drop("_framed")


def with_post_fields(df: DataFrame) -> DataFrame:
    """Extract the declared post fields from ``object``; null where the JSON type doesn't match.

    The ``written`` struct holds the raw values of the same fields.
    """
    typed_cols = {
        key: strict_cast(col("written")[key], dtype)
        for key, dtype in FIELD_TYPES.items()
    }
    df = with_column_no_pushdown(df, "written", extract_fields("object", FIELD_TYPES))
    return df.withColumns(typed_cols)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``object`` and extract its post fields."""
    return with_post_fields(with_json_object(lines, "json_text"))


def with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation check that a parsed line fails; null if it is valid.

    ``missing_keys`` lists the missing fields when the reason is ``missing_key``.
    """
    reason = (
        when(~col("post_mode").isin(*[mode.name for mode in MODES]), "unknown_mode")
        .when(col("object").isNull(), "not_an_object")
        .when(col("missing_keys") != "", "missing_key")
        .when(~is_post_id("id"), "bad_id")
        .when(col("created_utc").between(0, MAX_EPOCH_SECONDS), None)
        .otherwise("bad_time")
    )
    return (
        parsed.withColumn("missing_keys", _missing_keys())
        .withColumn("reason", reason)
        .withColumn(
            "missing_keys", when(col("reason") == "missing_key", col("missing_keys"))
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add post fields and a rejection ``reason`` to each line, dropping intermediate columns.

    ``json_text`` is retained only for invalid lines, since it accounts for most of the row size
    and is needed only for quarantine.
    """
    validated = with_rejection_reason(parse_lines(lines)).drop("object", "written")
    return validated.withColumn(
        "json_text", when(col("reason").isNotNull(), col("json_text"))
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return validated.filter(col("reason").isNull())


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return validated.filter(col("reason").isNotNull())


def get_latest_lines(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest line per post. Retries re-ingest posts, sometimes with updated values."""
    return first_per_group(lines, [*POST_KEY, *extra_keys], [desc("line_id")])


def to_common_schema(posts: DataFrame) -> DataFrame:
    """Align both modes to one schema: add ``post_text`` and null ``num_comments`` for comments."""
    is_submission = col("post_mode") == SUBMISSION.name
    return posts.withColumns(
        {
            "post_text": when(is_submission, col("title")).otherwise(col("body")),
            "num_comments": when(is_submission, col("num_comments")),
        }
    )


def json_lines_table(
    warehouse: Warehouse, name: str, partition_by: Sequence[str]
) -> Table:
    """Return a text table with one ``json_text`` per line. ``partition_by`` is given as DDL."""
    schema = ", ".join(["json_text STRING", *partition_by])
    partition_cols = [column.split()[0] for column in partition_by]
    return warehouse.table(name, schema, partition_cols, file_format="text")


def _missing_keys() -> Column:
    def list_missing(keys: Sequence[str]) -> Column:
        return concat_ws(
            ",", *[when(col("written")[key].isNull(), key) for key in keys]
        )

    mode = col("post_mode")
    return coalesce(
        *[when(mode == m.name, list_missing(sorted(m.fields))) for m in MODES]
    )
