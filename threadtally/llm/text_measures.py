"""Text metrics used by the quality rules, computed over whole texts in a single pass."""

from __future__ import annotations

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from threadtally.llm.batches import (
    TokenizedTexts,
    as_numpy,
    factorize_rows,
    run_sums,
    iter_text_chunks,
)

TEXT_METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur at least twice, the first included",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_blocked_words": "words on the block list, whatever their case and edge punctuation",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_sentence_lines": "lines that end as a sentence does",
}


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = []
        for chunk in iter_text_chunks(texts):
            tokens = pc.ascii_split_whitespace(texts[chunk].fill_null(""))
            is_word = as_numpy(pc.not_equal(tokens.flatten(), ""))
            counts.append(run_sums(is_word, as_numpy(tokens.value_lengths())))
        return pa.array(np.concatenate(counts))

    return arrow_udf(count_words, "BIGINT")(text)


def compute_text_metrics(text: Column, blocked_words: Collection[str] = ()) -> Column:
    """Return a struct of all ``TEXT_METRICS``. Every metric is 0 for null or blank text."""
    normalized_blocked_words = sorted({word.lower() for word in blocked_words})

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        blocklist = pa.array(normalized_blocked_words, texts.type)
        chunk_metrics = [
            _compute_word_metrics(texts[chunk], blocklist)
            | _compute_line_metrics(texts[chunk])
            for chunk in iter_text_chunks(texts)
        ]
        columns = [
            np.concatenate([metrics[name] for metrics in chunk_metrics])
            for name in TEXT_METRICS
        ]
        return pa.StructArray.from_arrays(columns, list(TEXT_METRICS))

    return arrow_udf(
        compute_batch_metrics, ", ".join(f"{name} BIGINT" for name in TEXT_METRICS)
    )(text)


def _compute_word_metrics(
    texts: pa.Array, blocklist: pa.Array
) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary
    normalized_vocabulary = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_repeat_words": run_sums(_repeated_ngram_mask(words), words.counts),
        "n_letter_words": words.totals(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": words.totals(pc.utf8_is_upper(vocabulary)),
        "n_blocked_words": words.totals(pc.is_in(normalized_vocabulary, blocklist)),
    }


def _repeated_ngram_mask(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.owner[:-2] == words.owner[2:])
    ngram_ids = factorize_rows(
        words.owner[starts], *(words.ids[starts + offset] for offset in range(3))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines_by_text.flatten())
    has_word = pc.not_equal(trimmed, "")
    lines, trimmed = lines_by_text.flatten().filter(has_word), trimmed.filter(has_word)
    text_indices = as_numpy(pc.list_parent_indices(lines_by_text).filter(has_word))
    n_lines = np.bincount(text_indices, minlength=len(texts))
    line_ids = factorize_rows(text_indices, as_numpy(lines.dictionary_encode().indices))
    first_occurrences = np.unique(line_ids, return_index=True)[1]

    def count_matching_lines(pattern: str) -> np.ndarray:
        return run_sums(as_numpy(pc.match_substring_regex(trimmed, pattern)), n_lines)

    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(text_indices[first_occurrences], minlength=len(texts)),
        "n_bullet_lines": count_matching_lines(r"^([•‣◦▪·]|[-*]\s)"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)$"),
        "n_sentence_lines": count_matching_lines(r"""[.!?。！？]["'”’»)]*$"""),
    }
