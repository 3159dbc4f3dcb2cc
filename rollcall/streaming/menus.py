"""Sliding-window aggregation of menu usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start
from rollcall.functions.rules import is_create
from rollcall.operators.counting import sum_by, filter_not_null
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sources.schemas import DATE, LONG, TEXT, TIME, struct_of
from rollcall.sources.tables import Source, Tables
from rollcall.streaming.job import LogStream


class MenuWindows(LogStream):
    """Maintains the ``menu_windows`` table: event counts per menu in 1-hour windows sliding every 15 minutes."""

    columns = ("event_id", "log_date", "ts", "menu", "action")

    @property
    def windows(self) -> PartitionedBatchTable:
        schema = struct_of(
            window_start=TIME,
            window_end=TIME,
            menu=TEXT,
            event_count=LONG,
            creates=LONG,
            month=DATE,
        )
        return self.table("menu_windows", schema, "month")

    def prepare(self, log: DataFrame) -> DataFrame:
        return filter_not_null(log, "ts", "menu")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        window_columns = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "month": month_start("window.start"),
        }
        batch_counts = (
            self.first_arrivals(batch_df, batch_id)
            .groupBy(F.window("ts", "1 hour", "15 minutes"), "menu")
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(is_create()).alias("creates"),
            )
            .withColumns(window_columns)
            .drop("window")
        )
        self.windows.merge(
            batch_id,
            batch_counts,
            lambda counts: sum_by(counts, [*window_columns, "menu"]),
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("month")


def stream_menu_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log and return total and create event counts per menu and 1-hour sliding window."""
    return MenuWindows(spark).replay(Tables(spark, source).log)
