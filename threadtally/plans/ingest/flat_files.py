"""Conversion to and from CSV, for tools that support no other format."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, map_from_arrays, size, when

from threadtally.functions.csv_text import has_unclosed_quote, parse_integer
from threadtally.modes import FIELD_TYPES, MODES, PostMode
from threadtally.operators.captures import union_modes
from threadtally.operators.parallel import run_concurrently, ensure_parallelism
from threadtally.operators.reuse import cached
from threadtally.sources.csv_files import (
    validate_files,
    validate_records,
    csv_table,
    field_names,
    split_records,
)
from threadtally.sources.inputs import Inputs
from threadtally.sources.json_lines import (
    LINE_QUARANTINE_SCHEMA,
    filter_valid,
    validate_lines,
    filter_invalid,
    to_common_schema,
)
from threadtally.sources.tables import Table
from threadtally.sources.warehouse import Warehouse

_FILE_KEYS = ("subreddit", "post_mode", "file_week")
_POST_COLUMNS = (
    "id",
    "post_text",
    "author",
    "created_utc",
    "num_comments",
    "total_awards_received",
)

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("VOID", "BIGINT", "DOUBLE", "STRING")
_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

_RECORDS_SCHEMA = (
    "file_id BIGINT, id STRING, post_text STRING, author STRING, created_utc BIGINT,"
    " num_comments BIGINT, total_awards_received BIGINT,"
    " post_mode STRING, file_week DATE, subreddit STRING"
)
_QUARANTINE_SCHEMA = (
    "file_id BIGINT, file_name STRING, subreddit STRING, post_mode STRING, reason STRING,"
    " record_number INT, record STRING, file_week DATE"
)


def flatten_archive_to_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten every valid JSON line to a CSV record, and return the rows read back from the files.

    Commas, quotes, line breaks and surrounding spaces are preserved. CSV has no null string, so a
    missing text or author is read back as an empty string. Invalid lines are quarantined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = {mode: csv_table(warehouse, mode) for mode in MODES}
    quarantine = warehouse.table(
        "flatten_quarantine", LINE_QUARANTINE_SCHEMA, ["file_week"]
    )
    with cached(
        validate_lines(Inputs(spark, data_dir).raw("archive_lines"))
    ) as validated:
        files = validated.select(*_FILE_KEYS).distinct()
        run_concurrently(
            spark,
            lambda: quarantine.replace(
                files, filter_invalid(validated), repeatable=True
            ),
            *[
                partial(_write_csv, validated, mode, table)
                for mode, table in tables.items()
            ],
        )

    written = union_modes(
        lambda m: tables[m].read().withColumnRenamed(m.text_column, "post_text")
    )
    return written.fillna("", ["post_text", "author"]).select(
        *_FILE_KEYS, *_POST_COLUMNS
    )


def convert_csv_to_parquet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert the CSV files to typed, week-partitioned Parquet, without deduplication.

    The ``csv_quarantine`` table lists files skipped for an invalid suffix or mode, and holds
    records that are truncated, have the wrong field count or have an invalid timestamp.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(
        "csv_records", _RECORDS_SCHEMA, ["post_mode", "file_week", "subreddit"]
    )
    quarantine = warehouse.table("csv_quarantine", _QUARANTINE_SCHEMA, ["file_week"])
    files = validate_files(Inputs(spark, data_dir).table("csv_files"))
    partitions = filter_valid(files).select(*_FILE_KEYS).distinct()
    with cached(validate_records(ensure_parallelism(filter_valid(files)))) as records:
        rejected = filter_invalid(records).unionByName(
            filter_invalid(files), allowMissingColumns=True
        )
        run_concurrently(
            spark,
            lambda: quarantine.replace(
                files.select(*_FILE_KEYS).distinct(), rejected, repeatable=True
            ),
            lambda: table.replace(
                partitions, to_common_schema(filter_valid(records)), repeatable=True
            ),
        )
    return table.read().select("file_id", *_FILE_KEYS, *_POST_COLUMNS)


def csv_type_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each CSV file whose inferred type would differ from the declared type.

    Schema inference picks the narrowest type that fits all of a column's non-empty values. A single
    ``n/a`` turns a counter into a string, and ids like ``12e3`` become numbers, so the weekly files
    no longer share a schema.
    """
    records = split_records(
        filter_valid(validate_files(Inputs(spark, data_dir).raw("csv_files")))
    )
    exploded_fields = explode(map_from_arrays(field_names(), "fields")).alias(
        "field_name", "value"
    )
    value = col("value")
    type_index = (
        when(value == "", 0)
        .when(parse_integer(value).isNotNull(), 1)
        .when(value.rlike(_DECIMAL_NUMBER), 2)
        .otherwise(3)
    )
    declared_types = map_from_arrays(
        lit(list(FIELD_TYPES)), lit(list(FIELD_TYPES.values()))
    )
    return (
        records.filter(
            ~has_unclosed_quote("record") & (size("fields") == size(field_names()))
        )
        .select("file_id", "file_name", exploded_fields)
        .groupBy("file_id", "file_name", "field_name")
        .agg(get(lit(list(_INFERRED_TYPES)), F.max(type_index)).alias("guessed_type"))
        .withColumn("declared_type", declared_types[col("field_name")])
        .filter("guessed_type != declared_type")
    )


def _write_csv(checked: DataFrame, mode: PostMode, table: Table) -> None:
    lines = checked.filter(col("post_mode") == mode.name)
    table.replace(
        lines.select(*table.partition_by).distinct(),
        filter_valid(lines),
        repeatable=True,
    )
