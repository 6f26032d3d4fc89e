"""Secret detection in text, implemented in pure Spark SQL.

A high-recall regex selects every word that could be a key or password. Most candidates are
checksums, names or placeholders. A random forest trained on labelled findings filters out these
false positives using length, character transitions, dictionary coverage, path and context words.

A finding consists of a ``value``, its file ``path``, and the words ``before`` and ``after`` it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from threadtally.llm.documents import null_to_empty
from threadtally.llm.forest import ALWAYS_POSITIVE_FOREST, Forest, fit_forest
from threadtally.operators.reuse import materialize, with_column_no_pushdown

MAX_TRAINING_ROWS = 20_000
NEIGHBOURS = 3

# Default dictionary: words commonly found in identifiers and placeholders.
DICTIONARY = tuple(
    "access account admin api application auth base buffer build cache change class client code"
    " config content context controller count create data default dummy enter error event example"
    " factory fake file format get goes handler here http index info insert item key length list"
    " load local manager max message method name number object password path placeholder private"
    " provider public read replace request response result sample secret server service session"
    " set size stream string system test text time token type update user value version with word"
    " write xxx your".split()
)
# Feature patterns for context words and file paths. The forest learns the importance of each.
_NEIGHBOUR_CUES = (
    "token|secret|passw|pwd|key|credential|auth|bearer",
    r"commit|revision|sha-?\d|md5|checksum|digest|hash|etag|integrity|uuid|(\b|_)id\b|version",
    "example|sample|dummy|fake|placeholder|public",
)
_PATH_PATTERNS = (
    r"test|fixture|mock|example|sample|docs?/|readme|\.md$",
    r"\.env|config|settings|secret|credential|\.(ini|ya?ml|properties|tf)$",
    r"lock|\.sum$|\.min\.|vendor|changelog",
)
# Key prefixes of some widely used services.
_KEY_PREFIXES = (
    "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|eyJ)"
)
_SEPARATORS = r"""[\s"'`=:,;@?&|()\[\]{}<>]+"""
_CANDIDATE_PATTERN = (
    r"^(?:[!-~]{16,}+|(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[!-~]{8,}+)\z"
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to build its features."""

    forest: Forest
    dictionary: tuple[str, ...]


def find_candidates(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Return one finding per candidate secret in ``text``, with its ``doc_id`` and position.

    Candidates are ASCII words of at least 16 characters, or at least 8 if they contain both a
    digit and a letter. ``line`` and ``word`` are 1-based. Null or empty text yields no findings,
    duplicate rows yield duplicate findings, and other columns are ignored. Does not shuffle.
    """
    lines = docs.select(
        "doc_id",
        col(path_column).alias("path"),
        posexplode(split("text", "\n")).alias("line", "content"),
    ).filter(col("content").rlike("[0-9]|[!-~]{16}"))
    lines = with_column_no_pushdown(
        lines, "words", array_remove(split("content", _SEPARATORS), "")
    )
    words = lines.select("*", posexplode("words").alias("place", "value"))
    position = col("place")
    n_before = least("place", lit(NEIGHBOURS))
    words = words.withColumn("value", btrim("value", lit(".")))
    return words.filter(col("value").rlike(_CANDIDATE_PATTERN)).select(
        "doc_id",
        (col("line") + 1).alias("line"),
        (position + 1).alias("word"),
        "value",
        "path",
        F.slice("words", position - n_before + 1, n_before).alias("before"),
        F.slice("words", position + 2, NEIGHBOURS).alias("after"),
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 30,
    depth: int = 9,
    seed: int = 0,
) -> SecretModel:
    """Train an ``is_secret`` classifier on at most ``max_rows // 2`` findings per label.

    Sampling is hash-based, so the model doesn't depend on row order. Unlabelled findings are
    skipped, and other nulls are treated as empty. With no labels, the model accepts every finding.
    """
    findings = findings.selectExpr(
        "value", "path", "before", "after", "is_secret AS label"
    )
    sample = _balanced_sample(findings, max_rows // 2, seed)
    examples = materialize(
        sample.select(_build_features(dictionary).alias("features"), "label")
    )
    forest = (
        ALWAYS_POSITIVE_FOREST
        if examples.isEmpty()
        else fit_forest(examples, n_trees, depth, seed)
    )
    return SecretModel(forest, tuple(dictionary))


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the predicted probability that each finding is a secret."""
    score = transform(
        array(_build_features(model.dictionary)), model.forest.probability
    )[0]
    return with_column_no_pushdown(findings.drop("score"), "score", score)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "path",
    min_score: float = 0.5,
) -> DataFrame:
    """Score the findings from ``find_candidates`` and return those at or above ``min_score``."""
    scored = score_findings(find_candidates(docs, path_column), model)
    return scored.filter(col("score") >= min_score)


def _balanced_sample(findings: DataFrame, rows_per_label: int, seed: int) -> DataFrame:
    """Sample the lowest-hash findings per label into one deterministically sorted partition."""
    hash_fraction = pmod(xxhash64(lit(seed), *findings.columns), lit(2**53)) / 2**53
    n_positives, n_negatives = findings.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    # Without this prefilter, every task would send its top rows to the task that applies the limit.
    label_count = when(col("label"), n_positives).otherwise(n_negatives)
    prefiltered = materialize(
        findings.filter(hash_fraction * label_count < 2 * rows_per_label).hint(
            "rebalance"
        )
    )
    sort_keys = [hash_fraction, *findings.columns]
    positives = prefiltered.filter("label").orderBy(sort_keys).limit(rows_per_label)
    negatives = prefiltered.filter("NOT label").orderBy(sort_keys).limit(rows_per_label)
    return positives.union(negatives).repartition(1).sortWithinPartitions(sort_keys)


def _build_features(dictionary: Sequence[str]) -> Column:
    value = null_to_empty("value")
    length = greatest(F.length(value), lit(1))

    def coverage_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def transition_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def matches_pattern(text: Column, pattern: str) -> Column:
        return coalesce(text.rlike(f"(?i){pattern}"), lit(False))

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    previous_word = try_element_at("before", lit(-1))
    contexts = [previous_word, array_join("before", " "), array_join("after", " ")]
    features = [
        length,
        *map(
            coverage_ratio,
            [
                "[0-9]",
                "[A-Z]",
                "[^0-9A-Za-z]",
                "[0-9A-Fa-f]",
                f"(?i){dictionary_pattern}",
            ],
        ),
        transition_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        transition_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        transition_rate(r"(.)(?=\1)"),
        value.rlike(_KEY_PREFIXES),
        *(
            matches_pattern(context, pattern)
            for context in contexts
            for pattern in _NEIGHBOUR_CUES
        ),
        *(matches_pattern(col("path"), pattern) for pattern in _PATH_PATTERNS),
    ]
    return array(*(feature.cast("double") for feature in features))
