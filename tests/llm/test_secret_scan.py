"""Test secret scanner accuracy on held-out findings. All credentials here are random and synthetic."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_no_python_or_cross_join,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm import secret_scan
from threadtally.llm.forest import fit_forest

FINDINGS_SCHEMA = "value STRING, path STRING, before ARRAY<STRING>, after ARRAY<STRING>, is_secret BOOLEAN"
KEY = "9f3c1b7a5d2e8046c1f9b3a7d5e20864"


def generate_findings(seed, count):
    """Yield labelled secrets and hard negatives that differ only in context, path or characters."""
    rng = random.Random(seed)
    for n in range(count):
        alphabet = rng.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        key = "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        name = rng.choice(["token", "API_KEY", "password"])
        words = generate_text(n, 5).split()
        value, path, name, label = rng.choice(
            [
                (key, rng.choice([".env", "web", None]), name, True),
                (key, "web", name, True),
                (key, "tests/fixtures.py", name, False),
                (key, "web", rng.choice(["commit", "sha256", words[4]]), False),
                ("_".join(rng.sample(secret_scan.DICTIONARY, 5)), "web", name, False),
            ]
        )
        yield value, path, [*words[:2], name], words[2:], label


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, None, None, False), (KEY, None, [None], [], None)]
    labelled_df = create_df(
        spark, FINDINGS_SCHEMA, [*generate_findings(0, 1_500), *edge_case_rows]
    )
    return secret_scan.train_secret_model(labelled_df, max_rows=1_000)


def test_classifies_held_out_findings_accurately(spark, model):
    scored_df = secret_scan.score_findings(
        create_df(spark, FINDINGS_SCHEMA, generate_findings(1, 600)), model
    )
    assert scored_df.filter("(score >= 0.5) != is_secret").count() <= 6


def test_sql_forest_probabilities_match_spark_ml(spark):
    rng = random.Random(0)
    points = [[rng.random(), rng.randrange(3) * 1.0] for _ in range(300)]
    rows = [(point, rng.random() * 3 < sum(point)) for point in points]
    training_df = create_df(spark, "features ARRAY<DOUBLE>, label BOOLEAN", rows)
    forest = fit_forest(training_df, n_trees=5, depth=4, seed=3)
    vectors_df = training_df.select(
        forest.probability(col("features")).alias("ours"),
        array_to_vector("features").alias("features"),
        col("label").cast("int"),
    )
    scored_df = (
        RandomForestClassifier(numTrees=5, maxDepth=4, seed=3)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    assert scored_df.filter(
        F.abs(vector_to_array("probability")[1] - col("ours")) > 1e-9
    ).isEmpty()


def test_candidates_include_position_and_context(spark):
    text = (
        f'short words only\n{KEY}.\na b c pwd="hunter2!x", d e f g 12345678 {"é" * 20}'
    )
    candidates_df = secret_scan.find_candidates(
        create_documents_df(spark, [(1, text)]), "source"
    )
    assert sorted(collect_tuples(candidates_df)) == [
        (1, 2, 1, KEY, "web", [], []),
        (1, 3, 5, "hunter2!x", "web", ["b", "c", "pwd"], ["d", "e", "f"]),
    ]


def test_scan_reports_only_secrets_on_edge_case_rows(spark, model):
    secret_text = f'token = "{KEY}"'
    benign_text = f"commit {KEY}\ntoken = your_access_token_goes_here"
    rows = [
        *make_edge_case_rows(),
        (30, benign_text),
        *[(None, secret_text, None)] * 2,
        (31, "word " * 200_000 + secret_text),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    findings_df = secret_scan.scan_secrets(docs_df, model, "source")
    assert_no_python_or_cross_join(findings_df)
    expected = [(None, 2, KEY), (None, 2, KEY), (31, 200_002, KEY)]
    assert_same_rows(
        collect_tuples(findings_df.select("doc_id", "word", "value")), expected
    )
    assert secret_scan.scan_secrets(docs_df.limit(0), model, "source").isEmpty()


@pytest.mark.parametrize("label, score", [(None, 1.0), (True, 1.0), (False, 0.0)])
def test_single_class_or_unlabelled_data_yields_constant_model(spark, label, score):
    labelled_df = create_df(
        spark,
        FINDINGS_SCHEMA,
        [(*finding[:4], label) for finding in generate_findings(2, 30)],
    )
    scored_df = secret_scan.score_findings(
        labelled_df, secret_scan.train_secret_model(labelled_df)
    )
    assert collect_tuples(scored_df.select("score").distinct()) == [(score,)]
