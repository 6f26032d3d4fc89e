"""Schemas and readers for the input tables in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadtally.modes import COMMENT, SUBMISSION, PostMode, fields_schema
from threadtally.operators.captures import union_modes, get_latest_captures
from threadtally.operators.english import english_lemmas, english_stop_words
from threadtally.operators.lexicon import Lexicon
from threadtally.operators.parallel import ensure_parallelism
from threadtally.session import configure_session
from threadtally.storage import Folder, VersionedFolder

_LOG = logging.getLogger(__name__)
_CAPTURE_SCHEMA = "subreddit STRING, file_week DATE, retrieved_utc BIGINT"

SCHEMAS = {
    "api_pulls": (
        "pull_id BIGINT, subreddit STRING, post_mode STRING, interval_start STRING,"
        " interval_end STRING, try_number INT, started_at TIMESTAMP"
    ),
    "api_pages": (
        "request_id BIGINT, pull_id BIGINT, after_utc BIGINT, requested_at TIMESTAMP,"
        " status_code INT, response_text STRING"
    ),
    "archive_lines": (
        "line_id BIGINT, subreddit STRING, post_mode STRING, file_week DATE,"
        " landed_at TIMESTAMP, json_text STRING"
    ),
    "csv_files": (
        "file_id BIGINT, file_name STRING, subreddit STRING, post_mode STRING, file_week DATE,"
        " csv_text STRING"
    ),
    "lake_submissions": f"{fields_schema(SUBMISSION.fields)}, {_CAPTURE_SCHEMA}, link_flair_text STRING",
    "lake_comments": (
        f"{fields_schema(COMMENT.fields)}, {_CAPTURE_SCHEMA}, link_id STRING, parent_id STRING"
    ),
    "stored_facts": (
        f"{fields_schema(SUBMISSION.fact_fields)}, submission_date DATE, subreddit STRING"
    ),
    "stored_wordcounts": "word STRING, wordcount BIGINT, submission_date DATE, subreddit STRING",
    "schedule_runs": (
        "attempt_id BIGINT, post_mode STRING, week_start DATE, try_number INT, run_state STRING,"
        " started_at TIMESTAMP"
    ),
    "lemma_forms": "form STRING, lemma STRING",
    "stop_words": "word STRING",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``SCHEMAS``, each a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return Folder(self.spark, self.data_dir).has(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def raw(self, name: str) -> DataFrame:
        """Read a table of raw text with enough partitions to parse it on all cores."""
        return ensure_parallelism(self.table(name))

    def captures(self, mode: PostMode) -> DataFrame:
        """Read all captures of the mode's posts, including duplicates and older versions."""
        return self.table(lake_table_name(mode))

    def posts(self, mode: PostMode) -> DataFrame:
        """Return the latest capture of each post for the given mode."""
        return get_latest_captures(self.captures(mode))

    def all_posts(self) -> DataFrame:
        """Union the posts of both modes, with ``post_mode`` and a common ``post_text`` column."""
        return union_modes(
            lambda m: self.posts(m).withColumnRenamed(m.text_column, "post_text")
        )

    def lexicon(self) -> Lexicon:
        """Build a lexicon from the lemma dictionary and stop word list."""
        return Lexicon(self.lemma_forms(), self.stop_words())

    def landed_lemmas(self) -> VersionedFolder:
        """Return the versioned directory of dictionaries ingested from plain-text lemma lists."""
        return VersionedFolder(Folder(self.spark, self.data_dir) / "lemma_lists")

    def lemma_forms(self) -> DataFrame:
        """Read the latest ingested lemmas, falling back to ``lemma_forms``, then the built-ins."""
        if latest_version := self.landed_lemmas().newest():
            return self.spark.read.parquet(f"{latest_version.uri}/forms")
        if self.has("lemma_forms"):
            return self.table("lemma_forms")
        _LOG.warning("%s has no lemmas; using the few that are built in", self.data_dir)
        return english_lemmas(self.spark)

    def stop_words(self) -> DataFrame:
        """Read the ``stop_words`` table, falling back to Spark's English stop words."""
        if self.has("stop_words"):
            return self.table("stop_words")
        return english_stop_words(self.spark)


def lake_table_name(mode: PostMode) -> str:
    """Return the name of the input table that holds the mode's captures."""
    return f"lake_{mode.name}s"


def read_parquet(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read Parquet with its own schema, raising ``ValueError`` if a required column is missing."""
    df = spark.read.parquet(path)
    missing = [column for column in required_cols if column not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return df
