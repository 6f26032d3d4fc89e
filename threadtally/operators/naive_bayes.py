"""Naive Bayes classifier backed by DataFrames, so it scales to any number of labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    log,
    md5,
    sequence,
    sort_array,
    to_json,
)

from threadtally.operators.ranking import first_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary

_SMOOTHING = 0.3


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes text classifier with additive smoothing.

    A label's score is its ``prior``, plus a baseline log-likelihood (``toll``) for each
    in-vocabulary word, plus a ``gain`` for each word observed with that label.

    ``gains`` is sparse: it only contains observed (word, label) pairs. Log scores are scaled by
    1,000,000 and stored as integers, so their sums don't depend on summation order.
    """

    labels: DataFrame
    gains: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> NaiveBayes:
        """Train on the ``label`` and ``words`` columns, counting each word once per row."""
        word_counts = train_df.select(
            "label", explode(array_distinct("words")).alias("word")
        )
        word_counts = materialize(
            word_counts.groupBy("word", "label").agg(count("*").alias("uses"))
        )
        smoothing_total = _SMOOTHING * max(
            word_counts.select("word").distinct().count(), 1
        )
        label_totals = word_counts.groupBy("label").agg(F.sum("uses").alias("uses"))
        labels = (
            train_df.groupBy("label")
            .count()
            .join(label_totals, "label", "left")
            .fillna(0)
        )
        base_log_prob = _scaled_log(_SMOOTHING / (col("uses") + smoothing_total)).alias(
            "toll"
        )
        gain = _scaled_log(1 + col("uses") / _SMOOTHING).alias("gain")
        return cls(
            materialize(
                labels.select(
                    "label", _scaled_log(col("count")).alias("prior"), base_log_prob
                )
            ),
            word_counts.select("word", "label", gain),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/labels"), spark.read.parquet(f"{path}/gains")
        )

    def save(self, path: str) -> None:
        """Write both model tables as Parquet to a new directory."""
        self.labels.write.parquet(f"{path}/labels")
        self.gains.write.parquet(f"{path}/gains")

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the highest-scoring label for each row's ``words``, or null if there is none.

        Ties go to the smallest label. Each text is scored only against labels that share a word
        with it, plus the label with the best baseline score (excluding gains).
        """
        df = df.withColumn("_bag", md5(to_json(sort_array(array_distinct("words")))))
        words = df.select("_bag", explode_outer("words").alias("word")).distinct()
        vocabulary = self.gains.select("word", lit(True).alias("is_known")).distinct()
        words = materialize(join_summary(words, vocabulary, ["word"], "left"))
        bag_sizes = materialize(
            words.groupBy("_bag").agg(count("is_known").alias("known"))
        )

        baseline_scores = bag_sizes.join(self._best_without_gain(bag_sizes), "known")
        scores = (
            words.join(self.gains, "word")
            .groupBy("_bag", "label")
            .agg(F.sum("gain").alias("gain"))
            .join(self.labels, "label")
            .join(bag_sizes, "_bag")
            .selectExpr("_bag", "label", "prior + known * toll + gain AS score")
        )
        predictions = _select_best_label(
            scores.unionByName(baseline_scores.drop("known")), "_bag"
        )
        predictions = predictions.select("_bag", col("label").alias(output_col))
        return join_summary(df, predictions, ["_bag"], "left").drop("_bag")

    def _best_without_gain(self, bag_sizes: DataFrame) -> DataFrame:
        (max_known,) = bag_sizes.agg(F.max("known")).first()
        candidates = self.labels.withColumn(
            "known", explode(sequence(lit(0), lit(max_known or 0)))
        )
        scores = candidates.selectExpr(
            "known", "label", "prior + known * toll AS score"
        )
        return materialize(_select_best_label(scores, "known"))


def _select_best_label(scores: DataFrame, key: str) -> DataFrame:
    return first_per_group(scores, [key], [desc("score"), "label"])


def _scaled_log(ratio: Column) -> Column:
    return F.round(log(ratio) * 1_000_000).cast("bigint")
