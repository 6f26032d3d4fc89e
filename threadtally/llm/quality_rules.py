"""Rule-based quality filtering using a per-document bitmask of failed rules.

Texts are scanned once to build a metrics table, which holds each document's quality metrics and
one bit per failed rule. A policy is a version number and a mask over those bits, so applying a
different policy or running a rule ablation reads only the metrics table.

Thresholds follow Rae et al. (2021), "Scaling Language Models", and Penedo et al. (2024), "The
FineWeb Datasets". The rules are language-agnostic for text with space-delimited words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from threadtally.llm.documents import with_struct_fields
from threadtally.llm.text_measures import compute_text_metrics

# Failure predicate for each rule. A rule's position here determines its bit, and persisted bitmasks
# depend on that: only append new rules, and never change or remove an existing one.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "mostly_capitals": "100 * n_capital_words > 50 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "very_long": "n_words > 100000",
    "blocked_words": "n_blocked_words > 0",
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}

# Default blocklist of common English insults.
DEFAULT_BLOCKED_WORDS = (
    "idiot",
    "idiots",
    "imbecile",
    "loser",
    "losers",
    "moron",
    "morons",
    "scum",
    "stupid",
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]


BASE_POLICY = Policy(1, ("few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "few_letter_words",
        "mostly_capitals",
        "mostly_repeated_lines",
        "mostly_bullets",
        "many_ellipses",
    ),
)
STRICT_POLICY = Policy(
    3,
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "few_sentences",
        "very_long",
        "blocked_words",
    ),
)


def with_quality_metrics(
    docs: DataFrame, blocked_words: Collection[str] = DEFAULT_BLOCKED_WORDS
) -> DataFrame:
    """Add quality metrics for ``text`` and a ``failed_rules`` bitmask, without a shuffle.

    Rows are evaluated independently, so duplicates are preserved and get identical results. A null
    or blank text has no words and fails only ``few_words``. The new columns replace any existing
    columns with the same names.
    """
    metrics = with_struct_fields(docs, compute_text_metrics(col("text"), blocked_words))
    failure_bits = (
        expr(RULES[name]).cast("bigint") * bit for name, bit in RULE_BITS.items()
    )
    return metrics.withColumn("failed_rules", sum(failure_bits))


def fails_any_rule(rules: Iterable[str]) -> Column:
    """Return a predicate for whether ``failed_rules`` includes any of the named rules."""
    return col("failed_rules").bitwiseAND(_rule_bitmask(rules)) != 0


def rule_names(bitmask: Column) -> Column:
    """Decode a bitmask into an array of rule names."""
    names = (
        when(bitmask.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    )
    return array_compact(array(*names))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag to each metrics row, along with the ``policy_version`` applied."""
    return metrics.withColumns(
        {"kept": ~fails_any_rule(policy.rules), "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with their original columns unchanged."""
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    return (
        apply_policy(with_quality_metrics(wrapped_docs), policy)
        .filter("kept")
        .select("row.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute each rule's impact under a policy, omitting rules that no document fails.

    ``n_changed`` and ``words_changed`` count the documents and words whose outcome would change if
    only that rule were disabled, or enabled if it isn't ``enforced``. ``implies`` lists the other
    rules that all of its ``n_failed`` documents also fail, and ``overlaps`` lists those that at
    least one of them fails.
    """
    bitmask_counts = metrics.groupBy("failed_rules").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(name).alias("rule"), lit(bit).cast("bigint").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    failures = bitmask_counts.select("*", inline(array(*rules))).filter(
        "failed_rules & bit != 0"
    )
    other_failures = col("failed_rules").bitwiseXOR(col("bit"))
    changes_outcome = (
        other_failures.bitwiseAND(_rule_bitmask(policy.rules)) == 0
    ).cast("bigint")
    return failures.groupBy(
        "rule", col("rule").isin(*policy.rules).alias("enforced")
    ).agg(
        F.sum("docs").alias("n_failed"),
        F.sum(changes_outcome * col("docs")).alias("n_changed"),
        F.sum(changes_outcome * col("words")).alias("words_changed"),
        rule_names(bit_and(other_failures)).alias("implies"),
        rule_names(bit_or(other_failures)).alias("overlaps"),
    )


def _rule_bitmask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))
