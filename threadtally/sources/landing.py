"""Ingest collected JSON Lines and CSV files into a data directory's input tables.

Metadata is parsed from the file name, as in ``stocks_submission_2022-03-06.json``, or from the
partition directories ``post_mode=.../file_week=.../subreddit=...`` written by the archive job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)

from threadtally.functions.dates import parse_date
from threadtally.operators.ranking import with_row_index
from threadtally.sources.inputs import SCHEMAS, Inputs
from threadtally.sources.tables import DEFAULT_PARTITION_NAME
from threadtally.storage import Folder, isolated_write_options

_FILE_NAME_PATTERN = r"/([^/]+)_([a-z]+)_(\d{4}-\d\d-\d\d)[^/]*\z"
_FILE_NAME_FIELDS = ("subreddit", "post_mode", "file_week")
_SOURCE_COLUMNS = ("source_time", "source_path")


def land_json_files(inputs: Inputs, files: str) -> None:
    """Append the files' lines to ``archive_lines``. Later files and lines get higher ids."""
    lines = _read_text_files(inputs, files, whole=False).withColumns(
        {"json_text": col("value"), "landed_at": col("source_time")}
    )
    _append_new_files(inputs, "archive_lines", "line_id", lines)


def land_csv_files(inputs: Inputs, files: str) -> None:
    """Append each file to ``csv_files`` as a single row, regardless of its extension.

    A row can't exceed 2 GB. Use ``import_csv_files`` for larger files.
    """
    contents = _read_text_files(inputs, files, whole=True).withColumnRenamed(
        "value", "csv_text"
    )
    _append_new_files(inputs, "csv_files", "file_id", contents)


def _read_text_files(inputs: Inputs, files: str, whole: bool) -> DataFrame:
    return inputs.spark.read.text(
        files, wholetext=whole, recursiveFileLookup=True
    ).select(
        "value",
        extract_path_field("subreddit").alias("subreddit"),
        extract_path_field("post_mode").alias("post_mode"),
        parse_date(extract_path_field("file_week")).alias("file_week"),
        col("_metadata.file_name"),
        col("_metadata.file_path").alias("source_path"),
        col("_metadata.file_modification_time").alias("source_time"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
    )


def extract_path_field(name: str) -> Column:
    """Extract ``subreddit``, ``post_mode`` or ``file_week`` from the row's source file path."""
    path = _decode_path(col("_metadata.file_path"))
    dir_pattern = f"/{name}=([^/]+)/"
    partition_value = _decode_path(
        replace(regexp_extract(path, dir_pattern, 1), lit(DEFAULT_PARTITION_NAME))
    )
    return (
        when(path.rlike(dir_pattern), partition_value)
        .when(
            path.rlike(_FILE_NAME_PATTERN),
            regexp_extract(path, _FILE_NAME_PATTERN, _FILE_NAME_FIELDS.index(name) + 1),
        )
        .otherwise(raise_error(concat(lit(f"Can't tell the {name} of "), path)))
    )


def _decode_path(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _append_new_files(
    inputs: Inputs, table: str, id_column: str, df: DataFrame
) -> None:
    """Append rows with sequential ids, skipping previously ingested files that are unmodified."""
    spark, path = inputs.spark, inputs.path(table)
    Folder(spark, path).create()
    schema = f"{SCHEMAS[table]}, source_time TIMESTAMP, source_path STRING"
    existing = spark.read.schema(schema).parquet(path)
    first_id = (existing.agg(F.max(id_column)).first()[0] or 0) + 1
    new_rows = df.join(
        existing.select(*_SOURCE_COLUMNS).distinct(), list(_SOURCE_COLUMNS), "left_anti"
    )
    numbered = with_row_index(new_rows, [], [*_SOURCE_COLUMNS, "place"], "position")
    numbered = numbered.withColumn(id_column, col("position") + first_id)
    numbered.select(existing.columns).write.options(**isolated_write_options()).mode(
        "append"
    ).parquet(path)
