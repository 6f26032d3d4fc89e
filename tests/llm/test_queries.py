"""Compare queries with their reference SQL on sample, edge-case and empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm import queries
from threadtally.plain_sql import load_plain_sql

QUERIES_WITH_SQL = [
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.shared_lines,
]
QUERIES_WITHOUT_SQL = {
    queries.source_mix: "documents",
    queries.similar_documents: "documents",
    queries.page_texts: "pages",
}


def write_corpus(spark, data_dir, docs, **tables):
    create_documents_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    for name, rows in tables.items():
        create_df(spark, queries.SCHEMAS[name], rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://A.Example.NET/en/?q=://",
        "x://net",
        "x://net/#/",
    ]
    pages = [(None, url, None) for url in urls * 2]
    benchmark = [
        (10, generate_text(2, 14)),
        (9, generate_text(2, 11)),
        (2, "ONE"),
        (None, "la, la"),
        (3, None),
    ]
    data_dir = tmp_path_factory.mktemp("odd")
    return write_corpus(
        spark, data_dir, make_edge_case_rows(), pages=pages, benchmark=benchmark
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("none"), [], pages=[], benchmark=[]
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = conn.sql(load_plain_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


@pytest.mark.parametrize("data", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_one_row_per_input_row(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    input_table = pq.read_table(f"{data_dir}/{QUERIES_WITHOUT_SQL[query]}.parquet")
    ids = [(row[0],) for row in query(spark, data_dir).collect()]
    assert_same_rows(ids, [(value,) for value in input_table.column(0).to_pylist()])
