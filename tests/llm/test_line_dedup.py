"""Test line deduplication against brute force, with duplicates spanning batches and partitions."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    tiny_batches,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from threadtally.llm.line_dedup import dedup_lines, build_keep_bitmaps

SHARED_LINE = "twenty characters ok"


def brute_force(rows, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(ids) < min_documents
            or doc_id == max(ids - {None})
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text, *_ in rows
    ]


def test_bitmaps_encode_dropped_line_ranges(spark):
    short, accented = "é" * 19, "é" * 20
    rows = [
        (
            1,
            f"a\n{SHARED_LINE}\n\t{SHARED_LINE.upper()}\r\n{short}\n{accented}\n{SHARED_LINE}",
        ),
        (2, SHARED_LINE),
        (3, f"{short}\n{accented.upper()}"),
        (10, f"{SHARED_LINE}\n{short}\n{accented}\n{SHARED_LINE}"),
    ]
    bitmaps = build_keep_bitmaps(create_documents_df(spark, rows)).select(
        "key.id", "flips"
    )
    assert sorted(collect_tuples(bitmaps)) == [(1, [1, 3, 5, 6]), (2, [0, 1])]


@pytest.mark.parametrize("batch_rows, min_documents", [(1, 3), (7, 3), (50, 2)])
def test_result_is_independent_of_batch_boundaries(spark, batch_rows, min_documents):
    rng = random.Random(batch_rows)
    lines = (
        [f"{SHARED_LINE} {n}" for n in range(120)]
        + [SHARED_LINE] * 60
        + ["", "short"] * 5
    )
    rows = [
        (n // 2, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(110)
    ]
    with tiny_batches(spark, batch_rows):
        deduped_df = dedup_lines(
            create_documents_df(spark, rows), min_documents=min_documents
        )
        assert_same_rows(
            collect_tuples(deduped_df.select("doc_id", "text")),
            brute_force(rows, min_documents),
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_all_rows_and_columns(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduped_df.drop("text")), collect_tuples(docs.drop("text"))
    )
    assert_same_rows(
        collect_tuples(deduped_df.select("doc_id", "text")), brute_force(rows)
    )
