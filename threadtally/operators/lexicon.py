"""Dictionary-based text processing: lemmatization and stop word removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, lit

from threadtally.functions.text import lower_case, normalized_tokens, terms, tokens
from threadtally.operators.token_map import BroadcastTokenMap, JoinedTokenMap, TokenMap

# About 10 MB. Larger lists fall back to a join, which takes about twice as long.
MAX_BROADCAST_ENTRIES = 200_000

_STOP_WORD_SENTINEL = "<stop word>"


class Lexicon:
    """A lemma dictionary (unique ``form``, ``lemma``) and a stop word list (``word``).

    Each token is lemmatized once by exact match on ``form``, then dropped if it matches a stop word
    case-insensitively. Both steps are precomputed for every dictionary entry, so each token needs
    only one lookup.
    """

    def __init__(
        self,
        lemma_forms: DataFrame,
        stop_words: DataFrame,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ) -> None:
        lemmas = lemma_forms.selectExpr("form AS token", "lemma AS replacement")
        stop_tokens = stop_words.select(lower_case("word").alias("token"))
        entries = lemmas.unionByName(stop_tokens, allowMissingColumns=True)
        collected = entries.limit(max_broadcast_entries + 1).toArrow()
        if collected.num_rows <= max_broadcast_entries:
            pairs = list(zip(*collected.to_pydict().values()))
            self._lemmas, self._words = _build_broadcast_maps(
                entries.sparkSession, pairs
            )
        else:
            self._lemmas, self._words = _build_joined_maps(lemmas, stop_tokens)

    def with_words(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add ``words``: the lemmas of the text's normalized tokens, without stop words."""
        return self._with_words(df, normalized_tokens(text_column))

    def with_terms(
        self, df: DataFrame, text_column: str, max_words: int = 2
    ) -> DataFrame:
        """Add ``words`` and ``terms``. N-grams can span removed stop words, but not rows."""
        return self.with_words(df, text_column).withColumn(
            "terms", terms("words", max_words)
        )

    def with_stages(
        self, df: DataFrame, text_column: str, max_words: int = 2
    ) -> DataFrame:
        """Add every stage: ``tokens``, ``normalized``, ``lemmas``, ``words`` and ``terms``."""
        df = df.withColumns(
            {
                "tokens": tokens(text_column),
                "normalized": normalized_tokens(text_column),
            }
        )
        df = self._lemmas.apply(df, col("normalized"), "lemmas")
        df = self._with_words(df, col("normalized"))
        return df.withColumn("terms", terms("words", max_words))

    def _with_words(self, df: DataFrame, normalized: Column) -> DataFrame:
        mapped = self._words.apply(df, normalized, "words")
        return mapped.withColumn("words", array_remove("words", _STOP_WORD_SENTINEL))


def _build_broadcast_maps(
    spark: SparkSession, entries: list[tuple[str, str | None]]
) -> tuple[TokenMap, TokenMap]:
    lemmas = {token: lemma for token, lemma in entries if lemma is not None}
    stop_word_map = {
        token: _STOP_WORD_SENTINEL for token, lemma in entries if lemma is None
    }
    word_map = stop_word_map | {
        token: stop_word_map.get(lemma.lower(), lemma)
        for token, lemma in lemmas.items()
    }
    return BroadcastTokenMap(spark, lemmas), BroadcastTokenMap(spark, word_map)


def _build_joined_maps(
    lemmas: DataFrame, stop_tokens: DataFrame
) -> tuple[TokenMap, TokenMap]:
    stop_word_map = stop_tokens.distinct().withColumn(
        "replacement", lit(_STOP_WORD_SENTINEL)
    )
    is_stop_word = lower_case("replacement") == col("stop")
    flagged_lemmas = lemmas.join(
        stop_word_map.toDF("stop", "mark"), is_stop_word, "left"
    )
    word_map = flagged_lemmas.selectExpr(
        "token", "coalesce(mark, replacement) AS replacement"
    )
    unmatched_stop_words = stop_word_map.join(lemmas, "token", "left_anti")
    return JoinedTokenMap(lemmas), JoinedTokenMap(
        word_map.unionByName(unmatched_stop_words)
    )
