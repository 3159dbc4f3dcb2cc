"""Ingest the raw log into a date-partitioned table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.runtime import stage
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sinks.tables import table_path
from rollcall.sources.log_files import LogFolders
from rollcall.sources.schemas import DATE, SCHEMAS, TEXT, struct_of


def log_table(spark: SparkSession, target: str) -> PartitionedBatchTable:
    """Return the table of ingested events. Any report can use its ``read()`` result as ``activity_log``."""
    return PartitionedBatchTable(
        spark, table_path(target, "activity_log"), SCHEMAS["activity_log"], "log_date"
    )


def log_quarantine(spark: SparkSession, target: str) -> PartitionedBatchTable:
    """Return the quarantine table, which stores each rejected line's raw text and rejection reason."""
    schema = struct_of(log_date=DATE, line=TEXT, problem=TEXT)
    return PartitionedBatchTable(
        spark, table_path(target, "activity_log_quarantine"), schema, "log_date"
    )


def ingest_log(
    spark: SparkSession,
    folders: LogFolders,
    target: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest the given days (all by default) and return daily ingestion statistics.

    Events are deduplicated and invalid lines are quarantined. Reloading a day overwrites its partition
    in both tables, even if the new data is empty, and leaves other partitions unchanged.
    """
    days = folders.days(spark) if days is None else days
    is_valid = F.col("problem").isNull()
    # Stage so the JSON is parsed only once. Keep the parsed event for valid lines and the raw text for invalid ones.
    lines = stage(
        folders.read(spark, days).withColumns(
            {
                "event": F.when(is_valid, F.col("event")),
                "line": F.when(~is_valid, F.col("line")),
            }
        )
    )
    events = lines.filter(is_valid).select("log_date", "event.*")

    batch_id = uuid.uuid4().hex
    partitions = [day.isoformat() for day in days]
    log_quarantine(spark, target).replace(batch_id, lines.filter(~is_valid), partitions)
    table = log_table(spark, target)
    # Reloading an expired partition fully restores it, so clear the note that points to its summary.
    table.replace(
        batch_id,
        events,
        partitions,
        notes=dict.fromkeys(partitions, ""),
        key="event_id",
    )
    return _summarize_ingestion(lines, table.written_by(batch_id))


def _summarize_ingestion(lines: DataFrame, loaded_events: DataFrame) -> DataFrame:
    input_stats = lines.groupBy("log_date").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("problem") == reason).alias(reason)
            for reason in ("malformed", "incomplete")
        ),
    )
    output_stats = loaded_events.groupBy("log_date").agg(
        F.count("*").alias("loaded"), F.sum(F.length("message")).alias("message_chars")
    )
    duplicate_count = (
        F.col("lines") - F.col("malformed") - F.col("incomplete") - F.col("loaded")
    )
    daily_stats = input_stats.join(output_stats, "log_date", "left").fillna(0)
    return daily_stats.select(
        *input_stats.columns,
        duplicate_count.alias("repeated"),
        "loaded",
        "message_chars",
    )
