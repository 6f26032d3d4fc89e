"""Flair and engagement models for submissions, trained and evaluated on a time-based split."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    dayofweek,
    greatest,
    lit,
    log1p,
    sqrt,
)

from threadtally.functions.dates import utc_date, utc_hour
from threadtally.functions.posts import known_count
from threadtally.functions.text import text_or_empty
from threadtally.intervals import parse_utc_instant
from threadtally.modes import SUBMISSION
from threadtally.operators.captures import exclude_bot_posts
from threadtally.operators.lexicon import Lexicon
from threadtally.operators.naive_bayes import NaiveBayes
from threadtally.operators.reuse import materialize
from threadtally.sources.inputs import Inputs
from threadtally.sources.model_store import model_path, save_model
from threadtally.sources.warehouse import Warehouse

FLAIR_MODEL = "flair"
ENGAGEMENT_MODEL = "engagement"
TEST_START = "2022-04-17"

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 16
# L2 penalty: shrinks each weight as if this many extra posts showed the feature had no effect.
_RIDGE_PENALTY = 20


def flair_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    test_start: str = TEST_START,
) -> DataFrame:
    """Train a naive Bayes classifier on title words and predict the flair of each test post.

    Flairs are user-defined, so the number of classes is unbounded and any of them can be predicted.
    The model is saved with its accuracy on the labelled test posts.
    """
    inputs = Inputs(spark, data_dir)
    flair = col("link_flair_text")
    posts = inputs.lexicon().with_words(
        exclude_bot_posts(inputs.posts(SUBMISSION)), "title"
    )
    train, test = _train_test_split(
        posts.select("id", flair, "words", "created_utc"), test_start
    )
    model = NaiveBayes.fit(
        train.filter(flair != "").select(flair.alias("label"), "words")
    )
    predictions = model.predict(test, "predicted_flair")
    predictions = materialize(predictions.select("id", flair, "predicted_flair"))
    accuracy = avg((flair == col("predicted_flair")).cast("int")).alias("accuracy")
    metrics = predictions.filter(flair != "").agg(accuracy).first().asDict()
    save_model(warehouse or Warehouse.scratch(spark), FLAIR_MODEL, model, metrics)
    return predictions


def suggest_flairs(
    posts: DataFrame, lexicon: Lexicon, warehouse: Warehouse
) -> DataFrame:
    """Add ``predicted_flair`` using the saved model. Posts need a ``title`` column."""
    model = NaiveBayes.load(warehouse.spark, model_path(warehouse, FLAIR_MODEL))
    scored = model.predict(
        materialize(lexicon.with_words(posts, "title")), "predicted_flair"
    )
    return scored.select(*posts.columns, "predicted_flair")


def engagement_regression(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    test_start: str = TEST_START,
) -> DataFrame:
    """Predict ln(1 + comments) for each test post from its title, subreddit and posting time.

    Trains a ridge regression and saves it with its test RMSE and the RMSE of a baseline that
    always predicts the training mean.
    """
    inputs = Inputs(spark, data_dir)
    posts = _with_feature_tokens(
        exclude_bot_posts(inputs.posts(SUBMISSION)), inputs.lexicon()
    )
    output_cols = ["id", "subreddit", "actual"]
    posts = posts.withColumn("actual", log1p(known_count("num_comments")))
    train, test = _train_test_split(
        posts.select(*output_cols, "signals", "created_utc"), test_start
    )
    labelled = train.filter("actual IS NOT NULL")
    post_count, mean = labelled.agg(count("*"), avg("actual")).first()
    if not post_count:
        return test.select(*output_cols, lit(0.0).alias("predicted"))

    model = _fit_engagement(labelled, post_count)
    predictions = materialize(
        model.transform(test).select(*output_cols, _clipped_prediction())
    )
    errors = [
        _rmse(col("predicted")).alias("rmse"),
        _rmse(lit(mean)).alias("baseline_rmse"),
    ]
    metrics = predictions.agg(*errors).first().asDict()
    save_model(warehouse or Warehouse.scratch(spark), ENGAGEMENT_MODEL, model, metrics)
    return predictions


def predict_engagement(
    posts: DataFrame, lexicon: Lexicon, warehouse: Warehouse
) -> DataFrame:
    """Add ``predicted`` using the saved model. Posts need a title, subreddit and creation time."""
    model = PipelineModel.load(model_path(warehouse, ENGAGEMENT_MODEL))
    scored = model.transform(_with_feature_tokens(posts, lexicon))
    return scored.select(*posts.columns, _clipped_prediction())


def _train_test_split(posts: DataFrame, test_start: str) -> tuple[DataFrame, DataFrame]:
    is_train = col("created_utc") < int(parse_utc_instant(test_start).timestamp())
    posts = materialize(posts)
    return posts.filter(is_train), posts.filter(~is_train)


def _with_feature_tokens(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``signals``: the title words plus categorical features as tokens like ``hour=14``."""
    features = {
        "subreddit": col("subreddit"),
        "hour": utc_hour("created_utc"),
        "weekday": dayofweek(utc_date("created_utc")),
        "question": text_or_empty("title").contains("?"),
    }
    tokens = [concat(lit(f"{name}="), v.cast("string")) for name, v in features.items()]
    return lexicon.with_words(posts, "title").withColumn(
        "signals", concat("words", array(*tokens))
    )


def _fit_engagement(train: DataFrame, post_count: int) -> PipelineModel:
    ridge = LinearRegression(
        labelCol="actual",
        regParam=_RIDGE_PENALTY / post_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
        tol=1e-3,
    )
    hasher = HashingTF(
        inputCol="signals", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return Pipeline(stages=[hasher, ridge]).fit(train)


def _clipped_prediction() -> Column:
    # Round because the trailing digits depend on the completion order of the training tasks.
    return F.round(greatest("prediction", lit(0.0)), 6).alias("predicted")


def _rmse(prediction: Column) -> Column:
    return sqrt(avg((col("actual") - prediction) ** 2))
