"""Column expressions for tokenization, text normalization and term extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    collate,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    upper,
    zip_with,
)

from threadtally.functions import ColumnOrName

# Separator between the words of an n-gram, e.g. "stock_market".
PHRASE_SEPARATOR = "_"

# In Java regexes \s matches only ASCII whitespace, so non-breaking spaces do not split tokens.
_TOKEN = r"\S+"
_NEITHER_LETTER_NOR_SPACE = r"[^\p{L}\s]+"
_CASHTAG = r"(?<![A-Za-z0-9])\$([A-Za-z]{1,5})(?![A-Za-z0-9])"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules, since plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def tokens(text: ColumnOrName) -> Column:
    """Split text into tokens on ASCII whitespace, preserving order."""
    return regexp_extract_all(text_or_empty(text), lit(_TOKEN), 0)


def normalized_tokens(text: ColumnOrName) -> Column:
    """Return lowercase tokens with non-letters removed, dropping any that become empty.

    Normalizing before splitting gives the same result as normalizing each token, but needs only
    one regex pass per text instead of one per token.
    """
    return tokens(lower_case(regexp_replace(text, _NEITHER_LETTER_NOR_SPACE, "")))


def drop_first(words: ColumnOrName, n: int = 1) -> Column:
    """Drop the first ``n`` elements of an array."""
    return F.slice(words, n + 1, size(words))


def adjacent_pairs(words: ColumnOrName) -> Column:
    """Return each pair of adjacent words as a struct of ``first_word`` and ``second_word``."""
    first_words = F.slice(words, 1, greatest(size(words) - 1, lit(0)))
    return arrays_zip(
        first_words.alias("first_word"), drop_first(words).alias("second_word")
    )


def ngrams(words: ColumnOrName, n: int) -> Column:
    """Return n-grams as joined phrases, or an empty array if there are fewer than ``n`` words."""
    ngram_count = greatest(size(words) - (n - 1), lit(0))
    phrases = F.slice(words, 1, ngram_count)
    for start in range(2, n + 1):
        phrases = zip_with(
            phrases,
            F.slice(words, start, ngram_count),
            lambda phrase, word: concat(phrase, lit(PHRASE_SEPARATOR), word),
        )
    return phrases


def terms(words: ColumnOrName, max_words: int = 2) -> Column:
    """Return all n-grams of 1 to ``max_words`` words, in order of n-gram size."""
    return concat(words, *[ngrams(words, n) for n in range(2, max_words + 1)])


def cashtags(text: ColumnOrName) -> Column:
    """Extract uppercase ticker symbols from mentions such as ``$abc``, keeping duplicates."""
    mentions = regexp_extract_all(text_or_empty(text), lit(_CASHTAG), 1)
    return transform(mentions, lambda symbol: upper(symbol))
