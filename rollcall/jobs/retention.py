"""Log retention: aggregate expired daily partitions into counts and compact recent ones."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.money import total
from rollcall.functions.rules import is_post
from rollcall.jobs.log_ingest import log_table
from rollcall.operators.columns import union_tagged
from rollcall.operators.counting import sum_by
from rollcall.settings import Settings
from rollcall.sinks.tables import table_path
from rollcall.sources.schemas import DATE, LONG, TEXT, struct_of

SUMMARY_SCHEMA = struct_of(
    log_date=DATE, center=LONG, menu=TEXT, action=TEXT, log_rows=LONG
)

_SUMMARY_KEYS = SUMMARY_SCHEMA.names[:-1]


class LogArchive:
    """Manage the log table in ``target`` and the summaries of its expired days.

    Each summary is written to a new directory. A single commit removes its days from the log and records that
    directory, so even after an interrupted run, every day is either raw or summarised, never both or neither.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.log = log_table(spark, target)
        self._summaries = table_path(target, "activity_log_summary")

    def expire(self, settings: Settings) -> None:
        """Summarise the days before the cutoff and compact the remaining days. This operation is idempotent.

        Late-arriving rows for an expired day are merged into its summary on the next run.
        """
        expired_days = [
            day for day in self.log.writes() if day < settings.cutoff.isoformat()
        ]
        if expired_days:
            write_dir = f"write=w{uuid.uuid4().hex}"
            counts = sum_by(
                self._counted(expired_days).unionByName(self.summary(expired_days)),
                _SUMMARY_KEYS,
            )
            counts.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(
                f"{self._summaries}/{write_dir}"
            )
            self.log.replace(
                write_dir,
                self.log.read(()),
                expired_days,
                notes=dict.fromkeys(expired_days, write_dir),
            )
        fragmented_days = [
            day for day, writes in self.log.writes().items() if len(writes) > 1
        ]
        if fragmented_days:
            self.log.replace(
                uuid.uuid4().hex, self.log.read(fragmented_days), fragmented_days
            )

    def summary(self, days: Collection[str] | None = None) -> DataFrame:
        """Return ``log_rows`` per day, center, menu and action for the given expired days (all by default)."""
        partition_notes = self.log.notes().items()
        active_writes = [
            (day, write_dir)
            for day, write_dir in partition_notes
            if write_dir and (days is None or day in days)
        ]
        if not active_writes:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        partition_paths = (
            f"{self._summaries}/{write_dir}/log_date={day}"
            for day, write_dir in active_writes
        )
        reader = self.spark.read.schema(SUMMARY_SCHEMA).option(
            "basePath", self._summaries
        )
        return reader.parquet(*partition_paths).select(*SUMMARY_SCHEMA.names)

    def inventory(self, settings: Settings) -> DataFrame:
        """Count stored rows, original log rows, posts and posting centers per day and storage ``tier``."""
        stored = union_tagged(
            {"summary": self.summary(), "raw": self._counted()}, "tier"
        )
        return stored.groupBy("log_date", "tier").agg(
            F.count("*").alias("stored_rows"),
            F.sum("log_rows").alias("log_rows"),
            total(F.when(is_post(settings), F.col("log_rows"))).alias("posts"),
            F.count_distinct(F.when(is_post(settings), F.col("center"))).alias(
                "posting_centers"
            ),
        )

    def _counted(self, days: Collection[str] | None = None) -> DataFrame:
        return self.log.read(days).select(
            *_SUMMARY_KEYS, F.lit(1).cast(LONG).alias("log_rows")
        )
