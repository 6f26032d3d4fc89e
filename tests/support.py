"""Test helpers for building small input tables and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtally.plain_sql import load_plain_sql
from threadtally.sources.inputs import SCHEMAS
from threadtally.sources.tables import Table

SUNDAY = date(2022, 3, 6)
SUNDAY_UTC = 1_646_524_800
HOUR, DAY, WEEK = 3_600, 86_400, 604_800

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(offset):
    """Return the date ``offset`` days after ``SUNDAY``."""
    return SUNDAY + timedelta(days=offset)


def get_week_start(created_utc):
    return day((created_utc - SUNDAY_UTC) // WEEK * 7)


def submission(post_id, created_utc=SUNDAY_UTC, title="stock", **fields):
    return (
        _make_snapshot(post_id, created_utc)
        | {"title": title, "num_comments": 0}
        | fields
    )


def make_comment(post_id, created_utc=SUNDAY_UTC, body="stock", **fields):
    thread_fields = {"link_id": "t3_a", "parent_id": "t3_a"}
    return (
        _make_snapshot(post_id, created_utc) | {"body": body} | thread_fields | fields
    )


def make_api_post(post_id, created_utc=SUNDAY_UTC, **fields):
    """Build an API post with the required keys for both submission and comment modes."""
    counters = {"num_comments": 1, "total_awards_received": 0}
    text_fields = {"title": "stock", "body": "stock", "author": "ann"}
    return {"id": post_id, "created_utc": created_utc} | text_fields | counters | fields


def line(line_id, post, **fields):
    """Build an ``archive_lines`` row, serializing ``post`` to JSON unless it is already a string."""
    return {
        "line_id": line_id,
        "subreddit": "stocks",
        "post_mode": "submission",
        "file_week": SUNDAY,
        "landed_at": datetime(2022, 5, 1, tzinfo=timezone.utc),
        "json_text": (
            post if isinstance(post, str) else json.dumps(post, sort_keys=True)
        ),
    } | fields


def make_api_pull(pull_id, **fields):
    """Build an ``api_pulls`` row for one attempt to fetch the week starting on ``SUNDAY``."""
    interval = {
        "interval_start": "2022-03-06T00:00:00Z",
        "interval_end": "2022-03-13T00:00:00Z",
    }
    return (
        {"pull_id": pull_id, "subreddit": "stocks", "post_mode": "submission"}
        | interval
        | fields
    )


def make_api_page(request_id, pull_id, posts, **fields):
    response = {"status_code": 200, "response_text": json.dumps({"data": posts})}
    return {"request_id": request_id, "pull_id": pull_id} | response | fields


def make_wordcount_rows(subreddit="stocks", **counts_by_word):
    """Build word count rows from ``word={offset: count}``, with offsets in days from ``SUNDAY``."""
    return [
        {
            "subreddit": subreddit,
            "word": word,
            "submission_date": day(offset),
            "wordcount": count,
        }
        for word, daily_counts in counts_by_word.items()
        for offset, count in daily_counts.items()
    ]


def write_tables(data_dir, **tables):
    """Append a Parquet file to each given table, and create any other missing tables as empty."""
    for name, ddl in SCHEMAS.items():
        path = Path(data_dir) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            columns = [column.split() for column in ddl.split(",")]
            schema = pa.schema(
                [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
            )
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert list(map(_row_sort_key, actual)) == list(map(_row_sort_key, expected))
    for left, right in zip(actual, expected):
        float_pairs = [(a, b) for a, b in zip(left, right) if isinstance(a, float)]
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in float_pairs), (
            left,
            right,
        )


def assert_matches_sql(df, query, data_dir):
    columns, expected = run_sql(data_dir, load_plain_sql(query))
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def get_data_files(table):
    """Return the table's data file paths, relative to its root directory."""
    root = to_local_path(table.folder.uri)
    paths = (str(path.relative_to(root)) for path in root.rglob("part-*"))
    return {path for path in paths if not path.startswith("_")}


@contextmanager
def stopped_at(table_name):
    """Inject a failure on the first write to ``table_name`` and assert that the job raises it."""
    original_insert = Table._insert

    def failing_insert(table, df, overwrite):
        if table.name.endswith(f"`{table_name}`"):
            raise InterruptedError("stopped for the test")
        original_insert(table, df, overwrite)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_insert", failing_insert)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def _make_snapshot(post_id, created_utc):
    return {
        "id": post_id,
        "author": "ann",
        "created_utc": created_utc,
        "total_awards_received": 0,
        "subreddit": "stocks",
        "file_week": get_week_start(created_utc),
        "retrieved_utc": created_utc + 60,
    }


def _row_sort_key(row):
    return repr([float if isinstance(value, float) else value for value in row])
