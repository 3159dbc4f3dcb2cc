"""Streaming sessionization of user activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import day_of
from rollcall.functions.rules import is_create
from rollcall.operators.counting import filter_not_null
from rollcall.operators.temporal import merge_intervals
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sources.schemas import DATE, LONG, TIME, struct_of
from rollcall.sources.tables import Source, Tables
from rollcall.streaming.job import LogStream

_COUNT_COLUMNS = ("event_count", "creates")


class UserSessions(LogStream):
    """Groups each user's events into sessions separated by inactivity gaps longer than ``idle_limit``.

    The ``session_parts`` table stores sessions split at midnight, so a late event only updates the rows for
    its user and date, even if it bridges two sessions. Partial sessions near midnight are merged on read.
    """

    columns = ("event_id", "log_date", "ts", "user_id", "action")
    idle_limit = timedelta(minutes=30)

    @property
    def parts(self) -> KeyedTable:
        schema = struct_of(
            user_id=LONG,
            event_date=DATE,
            first_ts=TIME,
            last_ts=TIME,
            event_count=LONG,
            creates=LONG,
        )
        return self.keyed_table("session_parts", schema, "event_date", "user_id")

    def prepare(self, log: DataFrame) -> DataFrame:
        return filter_not_null(log, "user_id", "ts")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        intervals = self.first_arrivals(batch_df, batch_id).select(
            "user_id",
            day_of("ts").alias("event_date"),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).alias("event_count"),
            F.when(is_create(), 1).otherwise(0).alias("creates"),
        )
        keys = ["user_id", "event_date"]
        self.parts.merge(
            batch_id,
            intervals,
            lambda df: merge_intervals(df, keys, self.idle_limit, _COUNT_COLUMNS),
        )

    def result(self) -> DataFrame:
        parts = self.parts.read().drop("event_date")
        max_gap = F.lit(self.idle_limit)
        near_midnight = day_of(F.col("first_ts") - max_gap) != day_of(
            F.col("last_ts") + max_gap
        )
        merged = merge_intervals(
            parts.filter(near_midnight), ["user_id"], self.idle_limit, _COUNT_COLUMNS
        )
        sessions = parts.filter(~near_midnight).unionByName(merged)
        return sessions.withColumnsRenamed(
            {"first_ts": "session_start", "last_ts": "session_end"}
        )


def stream_user_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log and return all user sessions, including open ones."""
    return UserSessions(spark).replay(Tables(spark, source).log)
