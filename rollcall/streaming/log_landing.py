"""Exactly-once ingestion of the live activity log into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import day_of
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.tables import Source, Tables
from rollcall.streaming.job import LogStream


class LogLanding(LogStream):
    """Maintains the ``activity_log`` table: one unmodified row per event, partitioned by ``log_date``."""

    columns = tuple(SCHEMAS["activity_log"].names)

    @property
    def landed(self) -> PartitionedBatchTable:
        return self.table("activity_log", SCHEMAS["activity_log"], "log_date")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.landed.append_unseen(batch_id, batch_df, "event_id")

    def result(self) -> DataFrame:
        return self.landed.read()


def stream_log_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log into a landing table and return summary statistics for each log date."""
    events = LogLanding(spark).replay(Tables(spark, source).log)
    return events.groupBy("log_date").agg(
        F.count("*").alias("event_count"),
        F.count_if(day_of("ts") < F.col("log_date")).alias("late_events"),
        F.count_if(F.col("ts").isNull()).alias("untimed_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
