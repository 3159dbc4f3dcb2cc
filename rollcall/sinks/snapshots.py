"""Dated snapshots: one directory of JSON documents per report and run date."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rollcall.sinks.documents import DOCUMENT_SCHEMA, JSON_OPTIONS
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sinks.tables import table_path

_COMMIT_LOG_DIR = "_published"


class SnapshotStore:
    """Manages the snapshots under a target directory.

    Each publish writes a new version directory under the snapshot's name, then adds a commit record that marks
    it as current and identifies the run. A failed write, including during a rerun, therefore never affects
    readers, and recovery needs only the commit log.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self._folder = HadoopDirectory(spark, target)

    def publish(
        self, name: str, documents: DataFrame, run_id: str | None = None
    ) -> None:
        """Replace the contents of the snapshot with ``documents``, which may be empty.

        ``run_id`` defaults to the id of the Spark application.
        """
        record = {
            "edition": self.write(name, documents),
            "run": run_id or self.spark.sparkContext.applicationId,
        }
        self._folder.add_record(
            f"{name}/{_COMMIT_LOG_DIR}/{len(self._records(name)) + 1:06d}.json", record
        )

    def write(self, name: str, documents: DataFrame) -> str:
        """Write an uncommitted version and return its directory name. This is the first step of ``publish``."""
        version_dir = f"edition-{uuid.uuid4().hex}"
        documents.write.options(**JSON_OPTIONS).json(
            f"{table_path(self._folder.path, name)}/{version_dir}"
        )
        return version_dir

    def is_complete(self, name: str) -> bool:
        return bool(self._records(name))

    def names(self) -> list[str]:
        """Return the names of all committed snapshots."""
        return [name for name in self._folder.names() if self.is_complete(name)]

    def written_by(self, name: str) -> str:
        """Return the id of the run that published a snapshot."""
        return self._current(name)["run"]

    def path_of(self, name: str) -> str:
        """Return the path of a snapshot's current version."""
        return f"{table_path(self._folder.path, name)}/{self._current(name)['edition']}"

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named snapshots (all committed ones by default), with ``_source`` as a JSON string."""
        paths = [
            self.path_of(name) for name in (self.names() if names is None else names)
        ]
        return self.spark.read.schema(DOCUMENT_SCHEMA).json(paths)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted version directories for cleanup. Call only while no run is publishing."""
        active_paths = set(map(self.path_of, self.names()))
        entries = (
            (name, entry)
            for name in self._folder.names()
            for entry in self._folder.names(name)
        )
        versions = (
            f"{self._folder.path}/{name}/{entry}"
            for name, entry in entries
            if entry.startswith("edition-")
        )
        return [path for path in versions if path not in active_paths]

    def _records(self, name: str) -> list[str]:
        return [
            entry
            for entry in self._folder.names(f"{name}/{_COMMIT_LOG_DIR}")
            if entry.endswith(".json")
        ]

    def _current(self, name: str) -> dict:
        if not (commit_files := self._records(name)):
            raise FileNotFoundError(
                f"No complete snapshot of {name} in {self._folder.path}"
            )
        return self._folder.read_record(f"{name}/{_COMMIT_LOG_DIR}/{commit_files[-1]}")
