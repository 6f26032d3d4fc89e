"""Small synthetic corpora and helpers for testing the training-data operators."""

import random
import re
import string
from contextlib import contextmanager

from tests.support import create_df
from threadtally.llm.queries import SCHEMAS

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "words",
    "hash",
    "count",
    "flips",
    "spans",
    "first",
    "value",
]


def generate_text(seed, n_words, per_line=12):
    """Generate sentences of random words, one per line. Different seeds share no phrases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n_words)]
    lines = (words[start : start + per_line] for start in range(0, n_words, per_line))
    return "\n".join(" ".join(line) + "." for line in lines)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [
        (doc_id, text, "en", source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_df(spark, SCHEMAS["documents"], records)


def with_conflicting_columns(rows):
    """Add columns whose names collide with the operators' internal columns, plus a map column."""
    return rows.selectExpr(
        "*", *(f"'mine' AS {name}" for name in INTERNAL_COLUMN_NAMES), "map(1, 2) AS m"
    )


def make_edge_case_rows():
    """Return documents with nulls, duplicate rows and ids, unusual characters and a very long text."""
    boilerplate = "All rights reserved by whoever wrote this."
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "a"),
        (None, f"{generate_text(1, 60)}\n{boilerplate}", "b"),
        (None, None, None),
        (4, f"{generate_text(2, 60)}\n{boilerplate}", "b"),
        (4, f"{generate_text(2, 60)}\n{boilerplate}", "b"),
        (4, f" {boilerplate.upper()}\r\n{generate_text(3, 60)}", "É"),
        (
            -5,
            f"İSTANBUL ÉTÉ été\u00a0x\u2003y 🙂🙂 \x00 \x1c ΟΔΟΣ\n\n{boilerplate}\n",
            "",
        ),
        (6, generate_text(4, 120_000), "a"),
        (7, "one", "a"),
        (8, "la la la la la\n" * 30, "b"),
        (9, "", "b"),
    ]


@contextmanager
def tiny_batches(spark, rows=7):
    """Shrink Arrow batches and disable coalescing so groups span batch and partition boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def assert_no_python_or_cross_join(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoop", plan)
