"""URL filtering with allow and block rules on host and path, implemented in pure Spark SQL.

Reversing a host's labels turns subdomain matching into prefix matching: ``net.example.`` is a
prefix of ``net.example.www.``. One prefix join finds the rule hosts that match each URL, and a
second finds the matching paths among their rules. This scales in both URLs and rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
)

from threadtally.llm.documents import join_decisions, null_to_empty
from threadtally.llm.prefix_join import join_on_prefix
from threadtally.operators.reuse import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and a ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence; ties go to
    the longer host, then to block over allow. If no rule matches, the verdict is ``default``. A
    null rule path is treated as empty. Rules with no host, or with a verdict other than allow or
    block, are ignored.

    The host is everything between ``://`` and the path, with ASCII letters lowercased. Host and
    path are empty if the URL is null or lacks ``://``. Duplicate rows are preserved, and the new
    columns overwrite existing columns of the same name.
    """
    pages = pages.withColumns(
        {
            "host": _lower_ascii(
                regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1)
            ),
            "path": regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2),
        }
    )
    rules = materialize(_normalize_rules(rules))
    distinct_urls = pages.select("host", "path").distinct()
    host_matches = join_on_prefix(
        distinct_urls.withColumn("key", _reverse_host(col("host"))),
        rules.select(col("host_key").alias("prefix")),
    )
    path_keys = host_matches.select(
        "host", "path", _path_key("prefix", "path").alias("key")
    )
    rule_matches = join_on_prefix(path_keys, rules).join(rules, "prefix")
    precedence = struct(length("rule"), length("host_key"), "verdict", "rule")
    join_key = struct("host", "path")
    best_matches = rule_matches.groupBy(join_key.alias("key")).agg(
        F.max(precedence).alias("best")
    )
    verdicts = join_decisions(
        pages,
        materialize(best_matches.select("key", "best.rule", "best.verdict")),
        join_key,
    )
    return verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    host = _lower_ascii(col("host"))
    path = null_to_empty("path")
    return valid_rules.select(
        _reverse_host(host).alias("host_key"),
        _path_key(_reverse_host(host), path).alias("prefix"),
        concat(host, path).alias("rule"),
        "verdict",
    ).distinct()


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str, path: Column | str) -> Column:
    return concat(host_key, lit("/"), path)
