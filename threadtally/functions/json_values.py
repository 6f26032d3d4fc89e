"""Strict JSON parsing with Spark's VARIANT type.

``from_json`` coerces ``12`` to ``"12"`` for a string field and cannot distinguish a missing key
from a null. Variants preserve the original values and types, which validation depends on.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from threadtally.functions import ColumnOrName, as_column

# Unicode noncharacter used inside JSON strings to mark values to restore on serialization.
_ESCAPE_MARKER = "\uffff"
_LOSSY_UNICODE_ESCAPE = r"\\(?<!\\\\)((?:\\\\)*+)u((?i:d[89a-f][0-9a-f]{2}|ffff))"
_LONG_INTEGER = r"-?[1-9][0-9]{38,}+(?=\s*+[,\]}])"
_OTHER_TOKEN = (
    rf"""[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_INTEGER})[0-9-][0-9.eE+-]*+"""
)


def parse_with_checksum(text: ColumnOrName) -> Column:
    """Wrap the text in a JSON array, ``[text, checksum]``, and parse it as a variant.

    Spark's parser stops after the first value, so it would accept two concatenated records. The
    checksum is the second element only if the text is exactly one JSON value, which
    ``extract_complete_object`` verifies.
    """
    checksum = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def extract_complete_object(parsed: ColumnOrName, text: ColumnOrName) -> Column:
    """Unwrap ``parse_with_checksum(text)``; return null unless the text is one complete object."""
    checksum_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    is_object = as_column(text).rlike(r"\A\s*\{")
    return when(
        checksum_matches & is_object, try_variant_get(parsed, "$[0]", "variant")
    )


def get_field(value: ColumnOrName, key: str) -> Column:
    """Return an object's ``key`` field as a variant. Only a missing key gives SQL null."""
    return try_variant_get(value, f"$.{key}", "variant")


def extract_fields(value: ColumnOrName, keys: Iterable[str]) -> Column:
    """Extract the given keys into a struct of variants in a single pass over the object."""
    return try_variant_get(
        value, "$", f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
    )


def strict_cast(value: ColumnOrName, sql_type: str) -> Column:
    """Cast a JSON string to ``STRING`` or integer to ``BIGINT``; return null on a type mismatch."""
    return when(
        schema_of_variant(value) == sql_type, as_column(value).try_cast(sql_type)
    )


def get_string_field(value: ColumnOrName, key: str) -> Column:
    """Return the decoded string at ``key``, or null if it is not a JSON string."""
    return strict_cast(get_field(value, key), "STRING")


def get_integer_field(value: ColumnOrName, key: str) -> Column:
    """Return the integer at ``key``, or null if it is not a JSON integer."""
    return strict_cast(get_field(value, key), "BIGINT")


def get_array_field(value: ColumnOrName, key: str) -> Column:
    """Return the array at ``key``, or null if it is not a JSON array."""
    return try_variant_get(value, f"$.{key}", "array<variant>")


def object_to_map(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map of variants. JSON nulls become SQL nulls."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(as_column(value).isNull() | (sql_type == "VOID"), "null")
        .when(sql_type.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), lower(sql_type))
        .otherwise("number")
    )


def escape_lossy_values(text: ColumnOrName) -> Column:
    """Replace JSON values that variant parsing would corrupt with marked strings.

    Variants turn unpaired surrogates (e.g. a truncated emoji) into ``?`` and round integers longer
    than 38 digits. ``to_ascii_json`` restores both. Escaping does not change whether the JSON is
    valid.
    """
    escaped = replace(text, lit(_ESCAPE_MARKER), lit(f"{_ESCAPE_MARKER}ffff"))
    escaped = regexp_replace(escaped, _LOSSY_UNICODE_ESCAPE, f"$1{_ESCAPE_MARKER}$2")
    long_integer_pattern = rf"\G((?:{_OTHER_TOKEN})*+)({_LONG_INTEGER})"
    quoted = regexp_replace(escaped, long_integer_pattern, f'$1"{_ESCAPE_MARKER}#$2"')
    return when(as_column(text).rlike("[0-9]{39}"), quoted).otherwise(escaped)


def to_ascii_json(value: ColumnOrName) -> Column:
    """Serialize to single-line ASCII JSON with sorted keys, reversing ``escape_lossy_values``."""

    def escape_non_ascii(segment: Column) -> Column:
        code_units = lower(F.hex(encode(segment, "UTF-16BE")))
        escapes = regexp_replace(code_units, "....", r"\\u$0")
        return when(octet_length(segment) == length(segment), segment).otherwise(
            escapes
        )

    text = regexp_replace(to_json(value), f'"{_ESCAPE_MARKER}#([0-9-]+)"', "$1")
    text = replace(text, lit(_ESCAPE_MARKER), lit(r"\u"))
    segments = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}+"), 0)
    return array_join(transform(segments, escape_non_ascii), "")
