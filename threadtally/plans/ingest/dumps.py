"""Importing CSV files of any size, each of which may span many weeks."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, lit, struct, to_csv, when

from threadtally.functions.csv_text import parse_integer
from threadtally.modes import FIELD_TYPES, PostMode, fields_schema, get_mode
from threadtally.operators.captures import WEEKLY_KEYS, with_week
from threadtally.operators.parallel import run_concurrently
from threadtally.operators.reuse import materialize
from threadtally.sources.csv_files import CSV_OPTIONS
from threadtally.sources.json_lines import filter_valid, filter_invalid
from threadtally.sources.landing import extract_path_field
from threadtally.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)
_QUARANTINE_SCHEMA = (
    "file STRING, reason STRING, record STRING, post_mode STRING, subreddit STRING"
)


def import_csv_files(
    path: str, warehouse: Warehouse, mode: str, subreddit: str = ""
) -> DataFrame:
    """Import a CSV file, directory or glob into the mode's typed, week-partitioned Parquet table.

    If ``subreddit`` is omitted, each file's name or directory must identify it. Every week and
    subreddit partition present in the input is overwritten, without deduplication. A missing text
    or author becomes an empty string. Records with the wrong field count or an invalid timestamp
    go to ``dump_quarantine``, which also lists files without a ``.csv`` suffix. Returns the full
    target table.
    """
    spark, post_mode = warehouse.spark, get_mode(mode)
    schema = f"{fields_schema(post_mode.fields)}, week_start DATE, subreddit STRING"
    lake = warehouse.table(f"{mode}_dumps", schema, ["week_start", "subreddit"], ["id"])
    quarantine = warehouse.table(
        "dump_quarantine", _QUARANTINE_SCHEMA, ["post_mode", "subreddit"]
    )
    source_columns = {
        "file": col("_metadata.file_name"),
        "post_mode": lit(mode),
        "subreddit": lit(subreddit) if subreddit else extract_path_field("subreddit"),
    }
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files = materialize(files.withColumns(source_columns).select(*source_columns))
    skipped = files.filter("NOT endswith(file, '.csv')").withColumn(
        "reason", lit("wrong_suffix")
    )
    if skipped_count := skipped.count():
        _LOG.warning(
            "Skipped %d files of %s that don't end in .csv", skipped_count, path
        )

    records = materialize(
        _read_and_validate_records(spark, path, post_mode, source_columns)
    )
    posts = with_week(filter_valid(records))
    rejected = filter_invalid(records).unionByName(skipped, allowMissingColumns=True)
    run_concurrently(
        spark,
        lambda: lake.replace(
            posts.select(*WEEKLY_KEYS).distinct(), posts, repeatable=True
        ),
        lambda: quarantine.replace(files, rejected, repeatable=True),
    )
    return lake.read()


def _read_and_validate_records(
    spark: SparkSession, path: str, mode: PostMode, source_columns: dict[str, Column]
) -> DataFrame:
    """Read CSV records and add a rejection reason to the invalid ones.

    Spark's reader streams each file. Fields are read as strings, so the reader marks a record as
    corrupt only when its field count is wrong.
    """
    options = {
        "columnNameOfCorruptRecord": "misshapen",
        "pathGlobFilter": "*.csv",
        **CSV_OPTIONS,
    }
    schema = ", ".join(f"{name} STRING" for name in [*mode.fields, "misshapen"])
    records = spark.read.options(**options).csv(path, schema, recursiveFileLookup=True)
    # Records are split on LF, so CRLF line endings leave a carriage return in the last field.
    last_field = mode.fields[-1]
    records = records.withColumns(
        {**source_columns, last_field: btrim(last_field, lit('"\r'))}
    )
    records = records.fillna("", mode.fields)
    reason = when(col("misshapen").isNotNull(), "field_count").when(
        ~col("created_utc").rlike(r"\A\d{1,10}\z"), "bad_time"
    )
    record = coalesce("misshapen", to_csv(struct(*mode.fields), {"escape": '"'}))
    int_columns = {
        name: parse_integer(col(name))
        for name in mode.fields
        if FIELD_TYPES[name] == "BIGINT"
    }
    validation_columns = {"reason": reason, "record": when(reason.isNotNull(), record)}
    return records.withColumns(int_columns | validation_columns)
