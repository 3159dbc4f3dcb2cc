"""List directories and store small JSON records on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from os import PathLike
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in this directory, or in ``subdir`` if given."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(subdir))
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any URI, in ``DataFrame.inputFiles`` format, equals this path or is under it."""

        def normalize_uri(uri: str) -> str:
            parts = urlparse(uri)
            return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}/"

        base_uri = normalize_uri(
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )
        return any(normalize_uri(uri).startswith(base_uri) for uri in uris)

    def read_record(self, name: str) -> dict:
        with closing(self._files.open(self._locate(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def add_record(self, name: str, record: dict) -> None:
        """Write a new JSON record atomically. Fails if the file already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        final_path = self._locate(name)
        temp_path = self._hadoop_path(
            final_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        if not self._files.rename(temp_path, final_path):
            raise OSError(f"Could not record {self.path}/{name}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
