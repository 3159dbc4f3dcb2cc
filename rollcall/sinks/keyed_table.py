"""A merge-on-read table in which each batch upserts only the keys that it changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.runtime import materialize
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sources.schemas import FLAG, LONG, struct_of


class KeyedTable:
    """A table with a small number of rows per integer ``key`` within each partition.

    Each batch appends new row versions to ``versions``, and readers select the latest version per key.
    Older versions are dropped during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        key: str,
    ) -> None:
        self.schema = schema
        self._key = key
        self._identity = [partition_by, key]
        storage_schema = StructType([*schema, *struct_of(version=LONG, removed=FLAG)])
        self.versions = PartitionedBatchTable(
            spark, path, storage_schema, partition_by, thin=self._latest
        )

    def has(self, batch: str) -> bool:
        return self.versions.has(batch)

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the (partition, key) pairs in ``like``."""
        if like is None:
            stored = self.versions.read()
        else:
            lookup_keys = like.select(*self._identity).distinct()
            stored = self.versions.read_near(like, self._key).join(
                lookup_keys, self._identity, "left_semi"
            )
        return self._latest(stored).filter(~F.col("removed")).select(*self.schema.names)

    def put(
        self,
        batch: str,
        df: DataFrame,
        cleared: DataFrame | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys. Keys in ``cleared`` but not in ``df`` are deleted."""
        changes = df.select(*self.schema.names, F.lit(False).alias("removed"))
        if cleared is not None:
            tombstones = cleared.select(
                *self._identity, F.lit(True).alias("removed")
            ).distinct()
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.versions.append(
            batch,
            changes.withColumn("version", F.lit(self.versions.version()).cast(LONG)),
            notes,
        )

    def merge(
        self,
        batch: str,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert ``combine(stored rows + changes)`` for the keys in ``changes``.

        ``combine`` is first applied to the changes alone, so it must accept its own output.
        """
        if not self.has(batch):
            reduced = materialize(combine(changes))
            self.put(
                batch,
                combine(self.read(like=reduced).unionByName(reduced)),
                notes=notes,
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*self._identity))
        return (
            df.withColumn("newest", latest_version)
            .filter(F.col("version") == F.col("newest"))
            .drop("newest")
        )
