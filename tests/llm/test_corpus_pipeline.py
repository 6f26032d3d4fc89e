"""Test that each stage removes only the content it targets in a synthetic corpus."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm.queries import SCHEMAS
from threadtally.operators.reuse import materialize

PASSAGE = generate_text(100, 60)
QUESTION = generate_text(101, 12)
CLEAN_DOCS = {n: generate_text(n, 80) for n in range(12)}
DIRTY_DOCS = {
    20: "too short",
    21: generate_text(21, 80).replace(" ", " | "),
    **{n: f"{generate_text(n, 80)}\n{PASSAGE}" for n in (30, 31, 32)},
    40: generate_text(40, 200),
    41: generate_text(40, 200) + " more",
    50: f"{generate_text(50, 80)} {QUESTION.title()}",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "abc"[n % 3]) for n, text in (CLEAN_DOCS | DIRTY_DOCS).items()]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, SCHEMAS["benchmark"], [(1, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    filtered = CLEAN_DOCS | {n: text for n, text in DIRTY_DOCS.items() if n >= 30}
    line_deduped = filtered | {n: generate_text(n, 80) for n in (30, 31)}
    doc_deduped = {n: text for n, text in line_deduped.items() if n != 41}
    decontaminated = {n: text for n, text in doc_deduped.items() if n != 50}

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [filtered, line_deduped, doc_deduped, decontaminated]
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        expected_rows = [(n, text, len(text)) for n, text in expected.items()]
        assert_same_rows(
            collect_tuples(docs.select("doc_id", "text", "n_chars")), expected_rows
        )

    mix = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(
        decontaminated[row.doc_id] == row.text and row.copy in (1, 2) for row in mix
    )
    n_words = sum(len(text.split()) for text in decontaminated.values())
    assert sum(len(row.text.split()) for row in mix) == pytest.approx(
        1.5 * n_words, abs=40
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(
    spark, corpus_dir, name, stage, rows
):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = stage(spark, docs, corpus_dir)
    assert result.drop("copy").dtypes == docs.dtypes
    n_rows = {
        "quality_rules": 5,
        "line_dedup": 13,
        "jaccard_join": 11,
        "decontamination": 13,
    }
    actual = result.filter("key = 'mine'").collect()
    assert (
        len(actual) == n_rows[name]
        if rows and name in n_rows
        else bool(actual) == bool(rows)
    )
