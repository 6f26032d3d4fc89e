"""Ingest a plain-text list of lemmas and their forms as a data directory's lemma dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    count_distinct,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
)

from threadtally.sources.inputs import Inputs

_ARROW = "->"


def land_lemma_list(inputs: Inputs, files: str) -> DataFrame:
    """Ingest lines like ``buy -> buys bought`` as the lemma dictionary for the word count jobs.

    Words are delimited by spaces or tabs and are not normalized. A form listed under several
    lemmas maps to the lexicographically smallest, and ``candidates`` counts those lemmas.
    Malformed lines are written to a ``rejected`` directory next to the dictionary. Returns the new
    dictionary, which supersedes any earlier version.
    """
    words = regexp_extract_all("line", lit(r"[^ \t]+"), 0)
    lines = inputs.spark.read.text(files).toDF("line").withColumn("words", words)
    forms = F.slice("words", 3, size("words"))
    is_entry = (array_position("words", _ARROW) == 2) & (size("words") > 2)
    is_entry &= ~array_contains(forms, _ARROW)
    dictionary = (
        lines.filter(is_entry)
        .select(get("words", 0).alias("lemma"), explode(forms).alias("form"))
        .groupBy("form")
        .agg(F.min("lemma").alias("lemma"), count_distinct("lemma").alias("candidates"))
    )
    rejected = lines.filter(~is_entry & (size("words") > 0)).select("line")
    with inputs.landed_lemmas().adding() as version:
        dictionary.write.parquet(f"{version.uri}/forms")
        rejected.write.parquet(f"{version.uri}/rejected")
    return inputs.lemma_forms()
