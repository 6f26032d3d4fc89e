"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage reads the full output of the previous stage. Outputs are written to the shared
checkpoint folder between stages, so losing an executor only recomputes part of one stage.
Stages preserve all input columns and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from threadtally.llm.decontamination import find_contamination, remove_documents
from threadtally.llm.jaccard_join import jaccard_join, deduplicate_by_class
from threadtally.llm.line_dedup import dedup_lines
from threadtally.llm.mixing import apply_mix, document_sizes
from threadtally.llm.quality_rules import filter_by_policy
from threadtally.llm.queries import read_table, plan_standard_mix
from threadtally.storage import create_scratch_folder, short_lived_scratch


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the standard quality policy. Null, blank and very short texts are dropped."""
    return filter_by_policy(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each boilerplate line in only one document. Preserve all rows and update ``n_chars``."""
    return dedup_lines(docs).withColumn("n_chars", length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate class. All null texts are kept."""
    return deduplicate_by_class(docs, jaccard_join(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return remove_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, numbered by ``copy``, to meet per-source targets."""
    return apply_mix(docs, plan_standard_mix(document_sizes(docs)))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/documents"
        with short_lived_scratch():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
