"""Report queries that run the operators on a data directory with the corpus build settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    explode,
    length,
    lit,
    sequence,
    sha2,
    size,
    struct,
)

from threadtally.llm import mixing
from threadtally.llm.decontamination import find_contamination
from threadtally.llm.documents import doc_id_from_key, null_to_empty
from threadtally.llm.html_extraction import extract_text
from threadtally.llm.jaccard_join import jaccard_join
from threadtally.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from threadtally.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    fails_any_rule,
    with_quality_metrics,
)
from threadtally.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from threadtally.operators.ranking import with_row_index
from threadtally.operators.reuse import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
}

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS`` from the file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_standard_mix(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Plan the data mix, assigning weights round-robin to sources sorted by name, nulls last."""
    sources = with_row_index(
        mixing.source_sizes(sizes), [], [asc_nulls_last("source")], "place"
    )
    weight = lit(list(weights))[(col("place") % len(weights)).cast("int")]
    weighted_sources = materialize(sources.withColumn("weight", weight))
    return mixing.plan_mix(
        sizes, mixing.source_targets(weighted_sources, MIX_SHARE, MAX_REPEATS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan = sizes.join(plan_standard_mix(sizes), "key")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    clusters = jaccard_join(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and evaluate the base rules and the standard policy.

    ``failed_rules`` also lists rules that the policy doesn't enforce, such as the rule on insults.
    """
    results = apply_policy(
        with_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return results.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        fails_any_rule(BASE_POLICY.rules).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    findings = find_contamination(docs, benchmark)
    return findings.withColumn("row", explode(sequence(lit(1), "n_rows"))).select(
        doc_id_from_key("key").alias("doc_id"),
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs), with_counts=True)
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)
