"""Detect and remove benchmark contamination in training documents using only Spark SQL.

The benchmark's word n-grams are hashed and broadcast. Each document n-gram is hashed and looked up
map-side, and matches are compared word for word to rule out hash collisions. Only the matches and
one narrow row per document are shuffled.

A word is a run of digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from threadtally.llm.documents import (
    join_decisions,
    document_key,
    null_to_empty,
    temp_column_name,
    exclude_by_keys,
)
from threadtally.operators.reuse import materialize, with_column_no_pushdown

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

# Size of one Bloom filter slot in a broadcast hash table, and the hash offsets that select its bits.
_SLOT_BYTES = 64
_BIT_OFFSETS = (40, 46, 52, 58)
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct n-gram as ``window``, with its ``hash`` and the ``items`` containing it.

    An item with fewer than ``ngram_size`` words yields one n-gram, and an item with no words yields
    none. Item ids are cast to strings; a null id becomes the empty string.
    """
    items = with_column_no_pushdown(
        benchmark.select("item_id", "text"), "words", _words()
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        items.filter("size(words) > 0")
        .select("item_id", "words", explode(starts).alias("start"))
        .groupBy(F.slice("words", col("start"), ngram_size).alias("window"))
        .agg(
            collect_set(coalesce(col("item_id").cast("string"), lit(""))).alias("items")
        )
        .withColumn("hash", _window_hash("window"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document with its ``key``, ``n_rows``, ``n_words`` and benchmark matches.

    ``n_rows`` counts the document's rows, including duplicates. ``spans`` are the maximal runs of
    matched words, as 1-based ``first`` and ``last`` positions. ``n_hit`` is their total length, and
    ``items`` are the sorted ids of the matched items. A null text has no words, and an empty
    benchmark matches nothing. Other columns are ignored.

    If the benchmark n-grams exceed ``max_broadcast_bytes``, a Bloom filter of that size is
    broadcast instead, and the rows that pass it go through a shuffle join. The result is the same.
    """
    benchmark_ngrams = materialize(build_benchmark_ngrams(benchmark, ngram_size))
    sizes, n_bytes = benchmark_ngrams.agg(
        collect_set(size("window")), F.sum(_estimate_row_bytes())
    ).first()
    doc_ngrams = _build_document_ngrams(docs, sizes)
    if (n_bytes or 0) <= max_broadcast_bytes:
        benchmark_ngrams = broadcast(benchmark_ngrams)
    else:
        doc_ngrams = _sieved(doc_ngrams, benchmark_ngrams, max_broadcast_bytes)

    is_sentinel = col("first") == 0
    is_match = ~is_sentinel & (col("seen") == col("window"))
    doc_matches = (
        doc_ngrams.join(benchmark_ngrams, "hash", "left")
        .filter(is_sentinel | col("window").isNotNull())
        .groupBy("key", "n_words")
        .agg(
            count_if(is_sentinel).alias("n_rows"),
            sort_array(collect_set(when(is_match, struct("first", "last")))).alias(
                "hits"
            ),
            collect_set(when(is_match, col("items"))).alias("items"),
        )
    )
    positions = flatten(
        transform("hits", lambda hit: sequence(hit["first"], hit["last"]))
    )
    return with_column_no_pushdown(
        doc_matches, "covered", sort_array(array_distinct(positions))
    ).select(
        "key",
        "n_rows",
        col("n_words").cast("bigint"),
        size("covered").cast("bigint").alias("n_hit"),
        _consecutive_ranges(col("covered")).alias("spans"),
        sort_array(array_distinct(flatten("items"))).alias("items"),
    )


def remove_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all other rows unchanged."""
    return exclude_by_keys(docs, findings.filter("n_hit > 0"))


def remove_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping every row."""
    temp_column = temp_column_name()
    spans = col(temp_column)

    def drop_matched_tokens(tokens: Column) -> Column:
        starts = concat(array(lit(0)), transform(spans, lambda span: span["last"] + 1))
        ends = concat(spans["first"], array(size(tokens)))
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(tokens, a + 1, b - a))
        )

    # Token 0 holds any leading separators, and token n is word n with its trailing separators.
    tokens = concat(
        array(regexp_extract("text", f"^[{_SEPARATORS}]*", 0)),
        regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0),
    )
    cleaned = array_join(transform(array(tokens), drop_matched_tokens)[0], "")
    contaminated = materialize(
        findings.filter("n_hit > 0").select("key", col("spans").alias(temp_column))
    )
    text = when(spans.isNull(), col("text")).otherwise(cleaned)
    return join_decisions(docs, contaminated).withColumn("text", text).drop(temp_column)


def _words() -> Column:
    lowered = translate(
        null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def _build_document_ngrams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return all n-grams of the given sizes, plus one sentinel per input row with ``first`` = 0."""
    texts = docs.select(document_key().alias("key"), "text")
    tokenized = with_column_no_pushdown(texts, "words", _words()).select(
        "key",
        "words",
        size("words").alias("n_words"),
        explode(lit([0, *sizes])).alias("n"),
    )
    starts = expr("IF(n = 0, array(0), sequence(1, n_words - n + 1))")
    ngrams = tokenized.filter("n <= n_words").select(
        "*", explode(starts).alias("first")
    )
    ngrams = ngrams.selectExpr(
        "key",
        "n_words",
        "first",
        "first + n - 1 AS last",
        "slice(words, greatest(first, 1), n) AS seen",
    )
    # Hash sentinels by document key to avoid skew; a shuffle join would otherwise send all to one task.
    sentinel_hash = when(col("first") == 0, xxhash64("key"))
    return ngrams.withColumn("hash", sentinel_hash.otherwise(_window_hash("seen")))


def _sieved(windows: DataFrame, known: DataFrame, max_bytes: int) -> DataFrame:
    """Prefilter n-grams, keeping sentinels, every hash in ``known`` and a few false positives.

    Uses a blocked Bloom filter: each hash sets four bits in one of a fixed number of 64-bit slots.
    A larger benchmark raises the false positive rate, but the filter's size stays bounded.
    """
    slot = pmod("hash", lit(max(max_bytes // _SLOT_BYTES, 1)))
    bits = (
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    mask = expr(" | ".join(bits))
    bloom_filter = known.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
    return (
        windows.join(broadcast(bloom_filter), slot == col("slot"), "left")
        .filter((col("first") == 0) | (col("bits").bitwiseAND(mask) == mask))
        .drop("slot", "bits")
    )


def _window_hash(column: str) -> Column:
    return xxhash64(column)


def _consecutive_ranges(numbers: Column) -> Column:
    """Return the ``first`` and ``last`` of each run of consecutive integers in a sorted array."""
    starts = F.filter(numbers, lambda n, i: ~get(numbers, i - 1).eqNullSafe(n - 1))
    ends = F.filter(numbers, lambda n, i: ~get(numbers, i + 1).eqNullSafe(n + 1))
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("first"), b.alias("last"))
    )


def _estimate_row_bytes() -> Column:
    """Return an upper bound on the size of an n-gram row in Spark's binary format."""
    texts = concat("window", "items")
    return 96 + 17 * size(texts) + octet_length(array_join(texts, ""))
