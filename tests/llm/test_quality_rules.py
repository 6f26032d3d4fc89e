"""Test each quality rule on synthetic text, and policies and ablations on precomputed metrics."""

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm import quality_rules as rules
from threadtally.llm.queries import quality_verdicts, read_table

CLEAN_TEXT = generate_text(0, 96)
CLEAN_LINES = CLEAN_TEXT.split("\n")
RULE_VIOLATION_CASES = [
    (CLEAN_TEXT, []),
    (generate_text(0, 50), []),
    (generate_text(0, 49), ["few_words"]),
    (None, ["few_words"]),
    (" \n", ["few_words"]),
    (f"{CLEAN_TEXT} {CLEAN_TEXT}".replace("\n", " "), ["repeated_phrases"]),
    (CLEAN_TEXT.replace(" ", "abcdefg "), ["odd_word_length"]),
    (CLEAN_TEXT.replace(" ", "# ", 9), []),
    (CLEAN_TEXT.replace(" ", "# ", 10), ["many_symbols"]),
    (" ".join(map(str, range(100, 130))) + " " + CLEAN_TEXT, ["few_letter_words"]),
    (CLEAN_TEXT.upper(), ["mostly_capitals"]),
    (CLEAN_TEXT + "\nyes." * 6, ["some_repeated_lines"]),
    (CLEAN_TEXT + "\nyes." * 12, ["mostly_repeated_lines", "some_repeated_lines"]),
    ("\n".join(f"• {line}" for line in CLEAN_LINES), ["mostly_bullets"]),
    (CLEAN_TEXT.replace(".", "...", 3), ["many_ellipses"]),
    (CLEAN_TEXT.replace(".", ""), ["few_sentences"]),
    (generate_text(0, 100_001), ["very_long"]),
    (f"{CLEAN_TEXT} Moron!", ["blocked_words"]),
]


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = rules.with_quality_metrics(
        create_documents_df(spark, enumerate(text for text, _ in RULE_VIOLATION_CASES))
    )
    result_df = metrics_df.orderBy("doc_id").select(
        rules.rule_names(col("failed_rules"))
    )
    assert [names for (names,) in result_df.collect()] == [
        names for _, names in RULE_VIOLATION_CASES
    ]


def test_metrics_do_not_cross_document_boundaries(spark):
    texts = ["a b c a b c d", "a b c", "d a b", "é🙂 <|>\né🙂 <|>\n é🙂 <|>\n \n "]
    metrics_df = rules.with_quality_metrics(
        create_documents_df(spark, enumerate(texts)).coalesce(1)
    ).orderBy("doc_id")
    result_df = metrics_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_tuples(result_df) == [
        (7, 7, 0, 0, 6),
        (3, 3, 0, 0, 0),
        (3, 3, 0, 0, 0),
        (6, 15, 9, 1, 6),
    ]


def test_policies_and_ablations_require_only_precomputed_metrics(spark):
    few_words_bit, many_symbols_bit, very_long_bit = (
        rules.RULE_BITS[name] for name in ("few_words", "many_symbols", "very_long")
    )
    rows = [
        (0, 100),
        (few_words_bit, 10),
        (few_words_bit, 20),
        (few_words_bit | many_symbols_bit, 30),
        (very_long_bit, 200_000),
    ]
    metrics_df = create_df(spark, "failed_rules BIGINT, n_words BIGINT", rows)
    for policy, expected_count in [
        (rules.STANDARD_POLICY, 2),
        (rules.STRICT_POLICY, 1),
    ]:
        accepted_df = rules.apply_policy(metrics_df, policy).filter("kept")
        assert (
            collect_tuples(accepted_df.select("policy_version"))
            == [(policy.version,)] * expected_count
        )
    assert sorted(collect_tuples(rules.compute_rule_ablations(metrics_df))) == [
        ("few_words", True, 3, 2, 30, [], ["many_symbols"]),
        ("many_symbols", True, 1, 0, 0, ["few_words"], ["few_words"]),
        ("very_long", False, 1, 1, 200_000, [], []),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_filter_by_policy_leaves_accepted_rows_unchanged(spark, rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "1 AS n_words", "false AS kept"
    )
    accepted_df = rules.filter_by_policy(docs_df)
    assert accepted_df.columns == docs_df.columns
    expected_df = docs_df.filter(
        "doc_id IN (4, 6) OR (doc_id IS NULL AND text IS NOT NULL)"
    )
    assert_same_rows(collect_tuples(accepted_df), collect_tuples(expected_df))


def test_quality_verdicts_match_labels(spark, larger_sample_dir):
    labels_df = read_table(spark, larger_sample_dir, "labels")
    verdicts_df = quality_verdicts(spark, larger_sample_dir).join(labels_df, "doc_id")
    accuracy_df = verdicts_df.filter("n_words >= 50").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.99
