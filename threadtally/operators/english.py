"""A small built-in English lexicon for counting terms without custom word lists."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from threadtally.operators.lexicon import Lexicon

# Regularly inflected words that are common on investing forums.
_REGULAR_NOUNS = (
    "account analyst bank bond broker chart day dividend earning fund investment investor month"
    " option portfolio price question rate sector share stock week year"
)
_REGULAR_VERBS = (
    "call expect gain help invest look market need profit report return start want"
)

# Common irregular words, mapping each lemma to its inflected forms.
_IRREGULAR = {
    "be": "am is are was were been being",
    "buy": "buys buying bought",
    "company": "companies",
    "do": "does doing did done",
    "drop": "drops dropping dropped",
    "fall": "falls falling fell fallen",
    "get": "gets getting got gotten",
    "go": "goes going went gone",
    "grow": "grows growing grew grown",
    "have": "has having had",
    "hold": "holds holding held",
    "index": "indexes indices",
    "lose": "loses losing lost",
    "loss": "losses",
    "make": "makes making made",
    "pay": "pays paying paid",
    "rise": "rises rising rose risen",
    "say": "says saying said",
    "sell": "sells selling sold",
    "tax": "taxes",
    "think": "thinks thinking thought",
    "trade": "trades trading traded",
}


def english_lexicon(spark: SparkSession) -> Lexicon:
    """Build a lexicon from Spark's English stop words and lemmas for common forum words."""
    return Lexicon(english_lemmas(spark), english_stop_words(spark))


def english_lemmas(spark: SparkSession) -> DataFrame:
    """Return a ``form`` to ``lemma`` lookup table for common words."""
    lemmas = {f"{noun}s": noun for noun in _REGULAR_NOUNS.split()}
    lemmas |= {
        verb + suffix: verb
        for verb in _REGULAR_VERBS.split()
        for suffix in ("s", "ed", "ing")
    }
    lemmas |= {
        form: lemma for lemma, forms in _IRREGULAR.items() for form in forms.split()
    }
    return spark.createDataFrame(
        pa.table({"form": list(lemmas), "lemma": list(lemmas.values())})
    )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words in a ``word`` column."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame(pa.table({"word": stop_words}))
