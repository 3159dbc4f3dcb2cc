"""A partitioned Parquet table with atomic, idempotent batch commits.

Plain Parquet cannot be updated safely in place: a job that fails midway leaves only some partitions
updated, and a retry double-counts them. Instead, each batch is written to a new directory, and a
commit record then lists the partitions that the directory appends to or replaces::

    <table>/write=<id>/<partition column>=<value>/part-*.parquet
    <table>/_batches/00000001.json

Readers use the commit log, so uncommitted batches are not visible. Concurrent writers are not
supported. This module never deletes files; ``unused_folders`` lists what is safe to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.ordered import deduplicate_by_range
from rollcall.sinks.batch_log import BatchLog
from rollcall.sinks.folders import HadoopDirectory

# Partitions are days or hash buckets. This limit allows over two centuries of daily partitions.
MAX_PARTITIONS = 100_000

_WRITES_PER_TIER = 8


class PartitionedBatchTable:
    """A table at ``path``, partitioned by a non-null date or integer column.

    Partition values are passed as strings, formatted as in directory names. Files are sorted by the
    schema's first column. ``thin`` is applied when appended batches are compacted and may drop obsolete rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        thin: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._thin = thin
        self._folder = HadoopDirectory(spark, path)
        self._log = BatchLog(self._folder)

    def exists(self) -> bool:
        """Return whether any batch has been committed. Until then, reads return no rows."""
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._log.count()

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return self._log.find(batch) is not None

    def notes(self) -> dict[str, str]:
        """Return the metadata committed with the batches, with the latest value for each key."""
        return dict(self._log.state()["notes"])

    def writes(self, partitions: Collection[str] | None = None) -> dict[str, list[str]]:
        """Map the given partitions (all by default) to their active write directories."""
        active = self._log.state()["writes"]
        return {
            value: writes
            for value, writes in active.items()
            if partitions is None or value in partitions
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default)."""
        return self._scan(self.writes(partitions))

    def read_near(self, df: DataFrame, key: str) -> DataFrame:
        """Read stored rows in the partitions of ``df``, filtered to its min/max range of the integer ``key``.

        Files are sorted and ids mostly increase over time, so Parquet statistics let the scan skip most data.
        """
        key_ranges = self._per_partition(df, F.min(key), F.max(key))
        bounds = [
            bound
            for min_max in key_ranges.values()
            for bound in min_max
            if bound is not None
        ]
        return self.read(key_ranges).filter(
            F.col(key).between(min(bounds, default=0), max(bounds, default=0))
        )

    def written_by(self, batch: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        record = self._log.find(batch)
        return self._scan({value: [record["write"]] for value in record["holds"]})

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return set(self._per_partition(df, F.count("*")))

    def append(
        self, batch: str, df: DataFrame, notes: Mapping[str, str] | None = None
    ) -> None:
        """Append ``df`` to the table unless the batch is already committed."""
        if not self.has(batch):
            self._compact()
            self._commit(batch, df, {}, notes)

    def append_unseen(self, batch: str, df: DataFrame, key: str) -> DataFrame:
        """Insert one row per ``key`` not already in its partition, and return the inserted rows.

        Replaying a committed batch returns the same rows, so a job that failed between this
        step and the next can safely retry both.
        """
        if not self.has(batch):
            key_cols = [self.partition_by, key]
            self.append(
                batch,
                df.dropDuplicates(key_cols).join(
                    self.read_near(df, key), key_cols, "left_anti"
                ),
            )
        return self.written_by(batch)

    def merge(
        self, batch: str, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``combine(stored rows + changes)``.

        Use this for partitions of bounded size, and ``KeyedTable`` for partitions that grow with the data.
        ``changes`` is read twice, first only to find its partitions, and must not change between reads.
        """
        if self.has(batch):
            return
        affected_partitions = self.partitions_of(changes)
        self.replace(
            batch,
            combine(self.read(affected_partitions).unionByName(changes)),
            affected_partitions,
        )

    def replace(
        self,
        batch: str,
        df: DataFrame,
        partitions: Collection[str],
        notes: Mapping[str, str] | None = None,
        key: str | None = None,
    ) -> None:
        """Truncate the given partitions and append ``df`` in one atomic commit.

        If ``key`` is given, ``df`` is deduplicated by key within each partition without an extra shuffle of its rows.
        It is then read more than once and must not change between reads.
        """
        if not self.has(batch):
            self._commit(batch, df, self.writes(partitions), notes, key=key)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted partition directories. Call only while no batch is running."""
        active_writes = self.writes()
        return [
            self._partition_path(write, value)
            for write in self._folder.names()
            if write.startswith("write=")
            for value in self._values_in(write)
            if write not in active_writes.get(value, ())
        ]

    def _compact(self) -> None:
        """Compact a partition's same-tier writes into one write of the next tier once they reach the threshold.

        This keeps write amplification and directories per partition logarithmic in the number of batches.
        """
        for tier in count():
            tier_writes = {
                value: [
                    write for write in writes if write.startswith(f"write=t{tier}-")
                ]
                for value, writes in self.writes().items()
            }
            to_compact = {
                value: writes
                for value, writes in tier_writes.items()
                if len(writes) >= _WRITES_PER_TIER
            }
            if not to_compact:
                return
            self._commit(
                uuid.uuid4().hex,
                self._thin(self._scan(to_compact)),
                to_compact,
                tier=tier + 1,
            )

    def _commit(
        self,
        batch: str,
        df: DataFrame,
        retires: dict,
        notes: Mapping[str, str] | None = None,
        tier: int = 0,
        key: str | None = None,
    ) -> None:
        write = f"write=t{tier}-{uuid.uuid4().hex}"
        df = df.select(*self.schema.names)
        # Both branches write one or two files for a small partition and spread a large one over many tasks.
        if key is None:
            balanced_df = df.hint("rebalance", self.partition_by)
        else:
            balanced_df = deduplicate_by_range(df, [self.partition_by, key])
        sorted_df = balanced_df.sortWithinPartitions(
            self.partition_by, self.schema.names[0]
        )
        sorted_df.write.partitionBy(self.partition_by).parquet(
            f"{self._folder.path}/{write}"
        )
        record = {
            "write": write,
            "holds": self._values_in(write),
            "retires": retires,
            "notes": dict(notes or {}),
        }
        self._log.commit({"batch": batch, **record})

    def _per_partition(self, df: DataFrame, *aggregations: Column) -> dict[str, list]:
        partition_stats = (
            df.groupBy(self.partition_by)
            .agg(*aggregations)
            .limit(MAX_PARTITIONS + 1)
            .collect()
        )
        if len(partition_stats) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.partition_by} has too many values to split a table by"
            )
        if any(row[0] is None for row in partition_stats):
            raise ValueError(f"{self.partition_by} is null in some rows")
        return {str(value): stats for value, *stats in partition_stats}

    def _values_in(self, write: str) -> list[str]:
        prefix = f"{self.partition_by}="
        return [
            name.removeprefix(prefix)
            for name in self._folder.names(write)
            if name.startswith(prefix)
        ]

    def _partition_path(self, write: str, value: str) -> str:
        return f"{self._folder.path}/{write}/{self.partition_by}={value}"

    def _scan(self, writes: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            self._partition_path(write, value)
            for value, names in writes.items()
            for write in names
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)
