"""Check the main word count job against hand-computed counts and CountVectorizer, and on reruns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import col, collect_list, flatten

from tests.support import (
    DAY,
    SUNDAY,
    SUNDAY_UTC,
    WEEK,
    assert_matches_sql,
    assert_same_rows,
    day,
    stopped_at,
    submission,
    collect_tuples,
    write_tables,
)
from threadtally.functions.dates import utc_date
from threadtally.modes import SUBMISSION
from threadtally.operators.term_counts import TermCountConfig, extract_weekly_terms
from threadtally.plans.wordcounts.daily import (
    count_parquet,
    wordcount_by_date,
    wordcount_refresh,
)
from threadtally.plans.wordcounts.vocabularies import (
    daily_count_vectors,
    weekly_vocabulary,
)
from threadtally.sources.inputs import Inputs

# Synthetic test data.
POSTS = [
    submission("zy", SUNDAY_UTC, "Stock market is falling!"),
    submission("zz", SUNDAY_UTC + 36_000, "The stock market, stock tips"),
    submission("100", SUNDAY_UTC + DAY, "Stocks and the markets"),
    submission("101", SUNDAY_UTC + DAY + 36_000, "Stock market is falling!"),
    submission(
        "102", SUNDAY_UTC + DAY, "Daily stock market thread", author="xAutoModerator"
    ),
    submission("103", SUNDAY_UTC + 2 * DAY, "$TSLA falls 10%", author=None),
    submission("104", SUNDAY_UTC + 2 * DAY, "2022 !!!"),
    submission("105", SUNDAY_UTC + WEEK - 1, "Don't fall"),
    submission("106", SUNDAY_UTC + WEEK, "Stock market is falling!"),
]
LEMMAS = {
    "stocks": "stock",
    "markets": "market",
    "falling": "fall",
    "falls": "fall",
    "is": "be",
}
EXPECTED_COUNTS = [
    ("stocks", word, count, day(offset))
    for offset, counts in {
        0: {"stock": 3, "market": 2, "stock_market": 2, "fall": 1},
        1: {"stock": 1, "market": 1, "stock_market": 1},
        2: {"fall": 1},
        6: {"fall": 1},
    }.items()
    for word, count in counts.items()
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        lake_submissions=POSTS,
        lemma_forms=[{"form": form, "lemma": lemma} for form, lemma in LEMMAS.items()],
        stop_words=[{"word": word} for word in ["the", "and", "be", "don't"]],
    )


def test_counts_match_hand_computed_values(spark, data_dir):
    assert_same_rows(
        collect_tuples(wordcount_by_date(spark, data_dir)), EXPECTED_COUNTS
    )


def test_max_terms_keeps_most_frequent_and_breaks_ties_alphabetically(spark, data_dir):
    counts = wordcount_by_date(spark, data_dir, rules=TermCountConfig(max_terms=2))
    assert_same_rows(
        collect_tuples(counts),
        [row for row in EXPECTED_COUNTS if row[1] in ("stock", "fall")],
    )


def test_each_week_has_its_own_vocabulary(spark, data_dir):
    vocabulary = weekly_vocabulary(
        spark, data_dir, TermCountConfig(min_texts=1, max_terms=1)
    )
    expected = [
        ("stocks", day(0), "stock", 3, 4, 0),
        ("stocks", day(7), "fall", 1, 1, 0),
    ]
    assert_same_rows(collect_tuples(vocabulary), expected)


def test_rerun_drops_counts_for_deleted_title(spark, data_dir, warehouse):
    wordcount_by_date(spark, data_dir, warehouse)
    deleted_post = POSTS[7] | {"title": None, "retrieved_utc": SUNDAY_UTC + 2 * WEEK}
    write_tables(data_dir, lake_submissions=[deleted_post])
    counts = wordcount_by_date(spark, data_dir, warehouse)
    assert_same_rows(
        collect_tuples(counts), [row for row in EXPECTED_COUNTS if row[1] != "fall"]
    )


def test_empty_week_with_null_typed_columns_returns_no_rows(
    spark, data_dir, tmp_path, warehouse
):
    path = str(tmp_path / "week.parquet")
    pq.write_table(pa.table({field: pa.nulls(0) for field in SUBMISSION.fields}), path)
    assert count_parquet(
        path, Inputs(spark, data_dir).lexicon(), warehouse, ["stocks"]
    ).isEmpty()


def test_input_missing_text_column_is_rejected(spark, data_dir, warehouse):
    inputs = Inputs(spark, data_dir)
    with pytest.raises(ValueError, match="lacks the columns"):
        count_parquet(inputs.path("lake_comments"), inputs.lexicon(), warehouse)


def test_counts_match_count_vectorizer(spark, larger_sample_dir):
    inputs = Inputs(spark, larger_sample_dir)
    titles = extract_weekly_terms(
        inputs.posts(SUBMISSION), SUBMISSION, inputs.lexicon()
    )
    titles = titles.filter(
        (col("subreddit") == "stocks") & (col("week_start") == SUNDAY)
    )
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=3).fit(titles)
    daily_terms = titles.groupBy(utc_date("created_utc").alias("day")).agg(
        flatten(collect_list("terms")).alias("terms")
    )
    expected = [
        ("stocks", model.vocabulary[index], int(count), row.day)
        for row in model.transform(daily_terms).collect()
        for index, count in zip(row.vector.indices, row.vector.values)
    ]
    counts = wordcount_by_date(spark, larger_sample_dir, subreddits=["stocks"])
    assert len(expected) > 100
    assert_same_rows(
        collect_tuples(counts.filter(counts.submission_date.between(day(0), day(6)))),
        expected,
    )


def test_decoded_vectors_match_word_counts(spark, awkward_dir, warehouse):
    daily_count_vectors(spark, awkward_dir, warehouse)
    assert_matches_sql(
        warehouse.wordcounts(SUBMISSION).read(), wordcount_by_date, awkward_dir
    )


def test_interrupted_refresh_can_be_retried(spark, awkward_dir, warehouse):
    warehouse.wordcounts(SUBMISSION).seed(
        Inputs(spark, awkward_dir).table("stored_wordcounts")
    )
    with stopped_at("submission_wordcounts"):
        wordcount_refresh(spark, awkward_dir, warehouse)
    refreshed = wordcount_refresh(spark, awkward_dir, warehouse)
    assert_matches_sql(refreshed, wordcount_refresh, awkward_dir)
