"""Directory and scratch space utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import os
import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from threadtally.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_EARLY_CLEANUP: ContextVar[ExitStack | None] = ContextVar("early_cleanup", default=None)


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class in a single Py4J call rather than one per segment of its name."""
    return getattr(spark._jvm, name)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given an escaped URI as in ``DataFrame.inputFiles``."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(
        get_java_class(spark, "java.net.URI")(uri)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


class Folder:
    """A directory that holds small metadata files alongside the data that Spark writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def has_any(self, pattern: str) -> bool:
        """Return whether the directory exists and contains an entry matching a glob pattern."""
        glob_filter = get_java_class(self.spark, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            self._files.exists(self._path)
            and len(self._files.listStatus(self._path, glob_filter)) > 0
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def children(self) -> list[Folder]:
        """Return the immediate subdirectories, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        entries = self._files.listStatus(self._path)
        return [
            self / entry.getPath().getName() for entry in entries if entry.isDirectory()
        ]

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small metadata file, or an empty marker file if no text is given."""
        stream = self._files.create(self._path.suffix(f"/{name}"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small metadata file, or None if it doesn't exist."""
        with self._unless_absent(name):
            stream = self._files.open(self._path.suffix(f"/{name}"))
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
        return None

    def note_time(self, name: str) -> float | None:
        """Return a file's modification time in epoch seconds, or None if it doesn't exist."""
        with self._unless_absent(name):
            status = self._files.getFileStatus(self._path.suffix(f"/{name}"))
            return status.getModificationTime() / 1000
        return None

    @contextmanager
    def _unless_absent(self, name: str) -> Iterator[None]:
        # Checking for existence first would race with the file's owner creating or deleting it.
        try:
            yield
        except Py4JJavaError as error:
            exception_name = error.java_exception.getClass().getSimpleName()
            if exception_name != "FileNotFoundException" and self.has(name):
                raise


class WorkFolder(Folder):
    """A new, uniquely named directory that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._files.delete(self._path, True)

    def remove_note(self, name: str) -> None:
        """Delete a metadata or marker file from the directory."""
        self._files.delete(self._path.suffix(f"/{name}"), False)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion on application exit."""
        self._files.deleteOnExit(self._path)


class VersionedFolder:
    """A directory of timestamped versions, where the latest complete one supersedes the rest."""

    def __init__(self, folder: Folder, commit_marker: str = "COMPLETE") -> None:
        self._folder = folder
        self._last_note = commit_marker

    @contextmanager
    def adding(self, marker_text: str = "") -> Iterator[Folder]:
        """Yield the directory for a new version and commit it only if the block succeeds."""
        version = self._folder / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        yield version
        version.write_note(self._last_note, marker_text)

    def newest(self) -> Folder | None:
        """Return the latest committed version, or None if there isn't one."""
        committed = (
            version
            for version in self._folder.children()
            if version.has(self._last_note)
        )
        return max(committed, key=lambda version: version.uri, default=None)


def isolated_write_options() -> dict[str, str]:
    """Return write options that isolate a job's uncommitted files from those of earlier jobs.

    By default, all jobs appending to a path share one temporary directory, so the next job would
    commit any files left by a killed one and duplicate those rows.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors and return its URI.

    It is deleted on application exit, or when an enclosing ``short_lived_scratch`` block ends.
    """
    folder = WorkFolder(spark, _shared_root(spark), f"threadtally-{label}")
    if cleanup := _EARLY_CLEANUP.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return folder.uri


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_EARLY_CLEANUP.reset, _EARLY_CLEANUP.set(cleanup))
        yield


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{os.path.abspath(tempfile.gettempdir())}"
