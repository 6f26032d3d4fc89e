"""The output dataset and the schemas and partitioning of tables shared between jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from threadtally.modes import PostMode, fields_schema
from threadtally.session import is_local_mode
from threadtally.sources.tables import Table, quote_identifier, quote_literal
from threadtally.storage import Folder, create_scratch_folder

_BY_SUBREDDIT = "_BY_SUBREDDIT"


class Warehouse:
    """A catalog database named ``dataset`` whose tables are stored under ``location``.

    If no location is given, an existing database keeps its own and a new one uses Spark's default.
    The files are the source of truth: a session without a persistent metastore recovers the same
    tables by opening the same location.

    Fact and count tables are partitioned by day, which suits many small subreddits loaded together.
    Creating the warehouse with ``by_subreddit`` also partitions each day by subreddit, so a run
    for one subreddit doesn't rewrite the others. This setting is persisted with the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: str,
        location: str | None = None,
        by_subreddit: bool = False,
    ) -> None:
        requested_uri = location and Folder(spark, location).uri
        location_clause = (
            f"LOCATION {quote_literal(requested_uri)}" if requested_uri else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(dataset)} {location_clause}"
        )
        self.spark = spark
        self.dataset = dataset
        self.folder = Folder(
            spark, unquote(spark.catalog.getDatabase(dataset).locationUri)
        )
        self._open_tables: dict[str, Table] = {}
        self._opening = threading.Lock()
        if requested_uri and requested_uri != self.folder.uri:
            raise ValueError(f"The dataset {dataset} already lies at {self.folder.uri}")
        on_cluster = not is_local_mode(spark.sparkContext.master)
        if on_cluster and not requested_uri and self.folder.uri.startswith("file:"):
            raise ValueError(
                f"{self.folder.uri} may be local; name a location that all share"
            )
        if by_subreddit and not self.folder.has(_BY_SUBREDDIT):
            if self.folder.has_any("*_{facts,wordcounts}"):
                raise ValueError(
                    f"The dataset {dataset} already has tables that are split by day"
                )
            self.folder.write_note(_BY_SUBREDDIT)
        self._within_days = ["subreddit"] if self.folder.has(_BY_SUBREDDIT) else []

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a trial run. Its files are deleted on application exit."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "warehouse"),
        )

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> Table:
        """Open a table in this warehouse, creating it if it doesn't exist."""
        table_args = (self.spark, self._qualified(name), f"{self.folder.uri}/{name}")
        with self._opening:
            if name not in self._open_tables:
                table = Table(
                    *table_args, schema, partition_by, sort_by, file_format, options
                )
                self._open_tables[name] = table
        return self._open_tables[name]

    def lake(self, mode: PostMode) -> Table:
        """Return the mode's lake table of typed posts, partitioned by week and subreddit."""
        schema = f"{fields_schema(mode.fields)}, week_start DATE, subreddit STRING"
        return self.table(
            f"{mode.name}_lake", schema, ["week_start", "subreddit"], ["id"]
        )

    def facts(self, mode: PostMode) -> Table:
        """Return the mode's fact table of posts, partitioned by creation date."""
        schema = f"subreddit STRING, {fields_schema(mode.fact_fields)}, {mode.date_column} DATE"
        partition_by = [mode.date_column, *self._within_days]
        return self.table(
            f"{mode.name}_facts", schema, partition_by, ["subreddit", "id"]
        )

    def wordcounts(self, mode: PostMode) -> Table:
        """Return the mode's table of daily term counts, partitioned by day."""
        schema = (
            f"subreddit STRING, word STRING, wordcount BIGINT, {mode.date_column} DATE"
        )
        partition_by = [mode.date_column, *self._within_days]
        return self.table(
            f"{mode.name}_wordcounts", schema, partition_by, ["subreddit", "word"]
        )

    def point(
        self,
        name: str,
        location: str | None,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register ``name`` as an external Parquet table at ``location``, or an empty one if None.

        Only catalog metadata changes. No data is copied, and the previous files stay intact.
        """
        table = self._qualified(name)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{table} owns its data, so it can't be pointed elsewhere")
        if location is None:
            empty_dir = self.folder / "no_rows"
            empty_dir.create()
            location = empty_dir.uri
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause}"
            f" LOCATION {quote_literal(location)}"
        )
        if partition_by:
            catalog.recoverPartitions(table)
        return self.spark.table(table)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, which is kept alongside the tables it writes."""
        return f"{self.folder.uri}/_checkpoints/{name}"

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.dataset)}.{quote_identifier(name)}"
