"""Test that models beat their baselines on held-out data and recover known synthetic structure."""

import random
import string
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    DAY,
    SUNDAY_UTC,
    assert_same_rows,
    day,
    create_df,
    read_table,
    submission,
    collect_tuples,
    write_tables,
)
from threadtally.modes import SUBMISSION
from threadtally.operators.neighbours import find_nearest_words
from threadtally.operators.word_vectors import DIMENSIONS, build_word_vectors
from threadtally.plans.models import predictions
from threadtally.plans.models.meanings import related_words, title_topics
from threadtally.plans.models.term_shapes import (
    term_count_forecast,
    term_trend_clusters,
)
from threadtally.sources.inputs import Inputs
from threadtally.sources.model_store import load_metrics

TERM_KEY_COLUMNS = ["subreddit", "word"]
TEST_START_UTC = SUNDAY_UTC + 42 * DAY
LARGE_VOCABULARY = [
    "".join(letters) for letters in product(string.ascii_lowercase[:15], repeat=4)
]


@pytest.fixture(scope="module")
def daily_counts(larger_sample_dir):
    """Pivot the stored counts to one row per term and one column per day."""
    counts_pdf = pd.DataFrame(read_table(larger_sample_dir, "stored_wordcounts"))
    return counts_pdf.pivot_table(
        "wordcount", TERM_KEY_COLUMNS, "submission_date", "max", fill_value=0
    )


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write synthetic titles, giving each subreddit its own vocabulary prefixed with its name."""
    rng, posts = random.Random(7), []
    for theme in ("oil", "chip"):
        words = [
            theme + first + second for first in "abcdefghij" for second in "abcdefgh"
        ]
        titles = (" ".join(rng.sample(words, 6)) for _ in range(500))
        posts += [
            submission(f"{theme}{n}", title=t, subreddit=theme)
            for n, t in enumerate(titles)
        ]
    return write_tables(tmp_path_factory.mktemp("themes"), lake_submissions=posts)


def assert_saved_model_reproduces_scores(
    result_df, score_fn, column, inputs, warehouse
):
    posts_df = inputs.posts(SUBMISSION).join(result_df, "id", "left_semi")
    scored_df = score_fn(posts_df, inputs.lexicon(), warehouse)
    assert_same_rows(
        collect_tuples(scored_df.select("id", column)),
        collect_tuples(result_df.select("id", column)),
    )


def test_flair_classifier_beats_majority_class_baseline(
    spark, larger_sample_dir, warehouse
):
    result_df = predictions.flair_classifier(spark, larger_sample_dir, warehouse)
    labelled_pdf = result_df.where("link_flair_text != ''").toPandas()
    accuracy = (labelled_pdf.link_flair_text == labelled_pdf.predicted_flair).mean()
    assert (
        accuracy
        >= labelled_pdf.link_flair_text.value_counts(normalize=True).max() + 0.3
    )
    assert load_metrics(warehouse, predictions.FLAIR_MODEL) == {
        "accuracy": pytest.approx(accuracy)
    }

    inputs = Inputs(spark, larger_sample_dir)
    score_fn = predictions.suggest_flairs
    assert_saved_model_reproduces_scores(
        result_df, score_fn, "predicted_flair", inputs, warehouse
    )


def test_engagement_regression_beats_mean_baseline(spark, larger_sample_dir, warehouse):
    result_df = predictions.engagement_regression(spark, larger_sample_dir, warehouse)
    posts_pdf = result_df.toPandas()
    rmse = ((posts_pdf.actual - posts_pdf.predicted) ** 2).mean() ** 0.5
    assert (posts_pdf.predicted >= 0).all()
    assert rmse <= 0.95 * posts_pdf.actual.std(ddof=0)
    assert load_metrics(warehouse, predictions.ENGAGEMENT_MODEL)[
        "rmse"
    ] == pytest.approx(rmse)

    inputs = Inputs(spark, larger_sample_dir)
    score_fn = predictions.predict_engagement
    assert_saved_model_reproduces_scores(
        result_df, score_fn, "predicted", inputs, warehouse
    )


def test_holdout_posts_do_not_leak_into_training(spark, tmp_path):
    train_post = submission(
        "a", TEST_START_UTC - 1, link_flair_text="Old", num_comments=0
    )
    holdout_posts = [
        submission(
            post_id, TEST_START_UTC, title, link_flair_text="New", num_comments=500
        )
        for post_id, title in [("b", "stock"), ("c", "stock"), ("d", None)]
    ]
    data_dir = write_tables(tmp_path, lake_submissions=[train_post, *holdout_posts])
    flairs = predictions.flair_classifier(spark, data_dir).collect()
    assert [row.predicted_flair for row in flairs] == ["Old"] * 3
    engagement = predictions.engagement_regression(spark, data_dir).collect()
    assert [row.predicted for row in engagement] == [0.0] * 3


def test_forecast_beats_seasonal_naive_baseline(spark, larger_sample_dir, daily_counts):
    result_pdf = term_count_forecast(spark, larger_sample_dir).toPandas()
    daily_pdf = result_pdf.pivot(index=TERM_KEY_COLUMNS, columns="submission_date")
    series = daily_counts[(daily_counts.iloc[:, :-7] > 0).sum(axis=1) >= 14]
    actual = series.iloc[:, -7:].to_numpy()
    last_week = series.iloc[:, -14:-7].to_numpy()
    assert (daily_pdf["actual"].to_numpy() == actual).all()
    assert (
        abs(daily_pdf["forecast"].to_numpy() - actual).mean()
        < abs(last_week - actual).mean()
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark, tmp_path):
    weekly_pattern = [1, 4, 9, 16, 9, 4, 2]
    rows = [
        {
            "subreddit": "stocks",
            "word": "a",
            "submission_date": day(n),
            "wordcount": count,
        }
        for n, count in enumerate(weekly_pattern[3:] + weekly_pattern * 2 + [1_000] * 7)
    ]
    result_df = term_count_forecast(
        spark, write_tables(tmp_path, stored_wordcounts=rows)
    )
    assert [row.forecast for row in sorted(result_df.collect())] == pytest.approx(
        weekly_pattern
    )


def test_trend_clusters_have_low_within_cluster_variance(
    spark, larger_sample_dir, daily_counts
):
    weekly_counts = daily_counts.T.groupby(lambda date: date.toordinal() // 7).sum().T
    totals = weekly_counts.sum(axis=1)
    shares = weekly_counts.div(totals, axis=0)[totals >= 20]
    result_pdf = (
        term_trend_clusters(spark, larger_sample_dir)
        .toPandas()
        .set_index(TERM_KEY_COLUMNS)
        .sort_index()
    )
    assert (
        result_pdf.index.equals(shares.index)
        and result_pdf.cluster_id.between(0, 5).all()
    )

    squared_distances = (
        (shares - shares.groupby(result_pdf.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(result_pdf.distance) == pytest.approx(
        list(squared_distances**0.5), abs=1e-9
    )
    assert (
        squared_distances.sum()
        <= 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_topic_model_separates_synthetic_themes(spark, themed_dir):
    shares_pdf = title_topics(spark, themed_dir, topics=2).toPandas()
    assert list(shares_pdf.groupby("subreddit").share.sum()) == pytest.approx([1, 1])
    for row in shares_pdf.loc[
        shares_pdf.groupby("subreddit").share.idxmax()
    ].itertuples():
        assert row.share > 0.8 and row.titles == 500
        assert all(
            term.startswith(row.subreddit) for term in row.topic_name.split(", ")
        )


def test_related_words_belong_to_the_same_theme(spark, themed_dir):
    rows = related_words(spark, themed_dir, size=3).collect()
    assert len(rows) > 400
    assert all(row.word != row.related_word for row in rows)
    assert sum(row.word[:-2] == row.related_word[:-2] for row in rows) > 0.98 * len(
        rows
    )


def test_flair_classifier_predicts_rare_labels_at_high_cardinality(spark, tmp_path):
    posts = [
        submission(
            f"{word}{created}", created, f"about {word}", link_flair_text=word.upper()
        )
        for word in LARGE_VOCABULARY[:500]
        for created in (SUNDAY_UTC, TEST_START_UTC)
    ]
    flairs_df = predictions.flair_classifier(
        spark, write_tables(tmp_path, lake_submissions=posts)
    )
    assert flairs_df.where("predicted_flair = link_flair_text").count() == 500


def test_topic_model_includes_all_recurring_terms_and_counts_all_titles(
    spark, tmp_path
):
    texts = [
        " ".join(LARGE_VOCABULARY[start : start + 100])
        for start in range(0, 12_000, 100)
    ]
    titles = {"wordy": [f"{text} {n}" for text in texts for n in range(4)]}
    titles |= {"rare": [f"zzz {n}" for n in range(3)], "mute": [None, "once"]}
    posts = [
        submission(f"{subreddit}{n}", title=title, subreddit=subreddit)
        for subreddit in titles
        for n, title in enumerate(titles[subreddit])
    ]
    data_dir = write_tables(tmp_path, lake_submissions=posts)
    shares = (
        title_topics(spark, data_dir, topics=2, passes=2)
        .toPandas()
        .groupby("subreddit")
    )
    assert shares.titles.max().to_dict() == {"wordy": 480, "rare": 3, "mute": 2}
    assert shares.share.max()["mute"] == 0.5 < shares.share.max()["rare"]


def test_rare_words_keep_their_vectors_in_large_corpus(spark):
    texts_df = spark.range(1_200).selectExpr(
        "IF(id < 100, array('rare', 'pair'), flatten(array_repeat(array('a', 'b'), 600))) AS words"
    )
    assert sorted(row.word for row in build_word_vectors(texts_df).collect()) == [
        "a",
        "b",
        "pair",
        "rare",
    ]


def neighbour_recall(vectors_df, dimensions, block_words, every=1, **search_options):
    """Return recall@10 against the exact nearest neighbours, sampling words at stride `every`."""
    result_pdf = (
        find_nearest_words(vectors_df, dimensions, 10, block_words, **search_options)
        .toArrow()
        .to_pandas()
    )
    vectors_pdf = vectors_df.toArrow().to_pandas()
    matrix = np.zeros((len(vectors_pdf), dimensions))
    for row, indices, weights in zip(
        matrix, vectors_pdf["axes"], vectors_pdf["weights"]
    ):
        row[indices] = weights / np.linalg.norm(weights)
    assert result_pdf.word.nunique() == len(vectors_pdf)
    nearest = np.argpartition(-matrix[::every] @ matrix.T, 11)[:, :11]
    words = vectors_pdf.word.to_numpy()
    exact_pairs = {
        (a, b)
        for a, neighbours in zip(words[::every], words[nearest])
        for b in neighbours
        if a != b
    }
    return len(exact_pairs & set(zip(result_pdf.word, result_pdf.related_word))) / len(
        exact_pairs
    )


def test_neighbour_recall_is_at_least_90_percent_on_sample_data(
    spark, larger_sample_dir
):
    inputs = Inputs(spark, larger_sample_dir)
    vectors_df = build_word_vectors(
        inputs.lexicon().with_words(inputs.all_posts(), "post_text")
    )
    assert neighbour_recall(vectors_df, DIMENSIONS, block_words=256) >= 0.9


def test_oversized_bucket_is_searched_exhaustively(spark):
    points = np.random.default_rng(0).normal(100, 1, (300, 8)).tolist()
    rows = [
        (word, list(range(8)), point) for word, point in zip(LARGE_VOCABULARY, points)
    ]
    vectors_df = create_df(
        spark, "word STRING, axes ARRAY<INT>, weights ARRAY<DOUBLE>", rows
    )
    assert neighbour_recall(vectors_df, 8, block_words=80) == 1


def test_neighbour_recall_is_at_least_90_percent_on_large_vocabulary(spark):
    points = np.random.default_rng(0).normal(size=(len(LARGE_VOCABULARY), 24)).tolist()
    rows = [
        (word, list(range(24)), point) for word, point in zip(LARGE_VOCABULARY, points)
    ]
    vectors_df = create_df(
        spark, "word STRING, axes ARRAY<INT>, weights ARRAY<DOUBLE>", rows
    )
    assert len(rows) > 50_000
    assert (
        neighbour_recall(vectors_df, 24, block_words=2_048, every=100, faint=0.7) >= 0.9
    )
