"""Alerts for centers that have stopped posting."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.counting import filter_not_null
from rollcall.operators.temporal import merge_intervals
from rollcall.plans.activity import posts
from rollcall.runtime import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sources.schemas import LONG, TIME, struct_of
from rollcall.sources.tables import Source, Tables
from rollcall.streaming.job import LogStream

# Buckets only determine the partition directory. A large bucket is still written by many tasks,
# and a micro-batch never rewrites one.
_BUCKETS = 8
_CENTER_KEYS = ("center_id", "bucket")


class CenterSilences(LogStream):
    """Maintain the ``alerts`` table: one row per center inactivity period longer than ``patience``.

    An alert is open while ``resumed_ts`` is null. State holds each center's merged activity
    intervals rather than individual posts, and alerts are the gaps after those intervals. A
    late-arriving post extends, adds or merges intervals, which shortens, splits or retracts an alert.

    ``observed_until`` is the cutoff time for measuring inactivity. Live streams omit it and use
    the latest post timestamp across all centers.
    """

    columns = ("ts", "menu", "action", "center")
    patience = timedelta(hours=168)

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        settings: Settings = DEFAULTS,
        *,
        observed_until: datetime | None = None,
    ) -> None:
        super().__init__(spark, target, settings)
        self._observed_until = observed_until

    @property
    def stretches(self) -> KeyedTable:
        schema = struct_of(center_id=LONG, bucket=LONG, first_ts=TIME, last_ts=TIME)
        return self.keyed_table("stretches", schema, "bucket", "center_id")

    @property
    def alerts(self) -> KeyedTable:
        schema = struct_of(
            center_id=LONG, last_post_ts=TIME, resumed_ts=TIME, bucket=LONG
        )
        return self.keyed_table("alerts", schema, "bucket", "center_id")

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return filter_not_null(posts(log_df, self.settings), "ts").select(
            "center_id",
            F.pmod(F.xxhash64("center_id"), F.lit(_BUCKETS)).alias("bucket"),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.alerts.has(batch_id):
            return
        new_intervals = materialize(self._unite(batch_df))
        self.stretches.merge(batch_id, new_intervals, self._unite)

        previous_cutoff = self.alerts.versions.notes().get("now")
        latest_ts = (
            self._observed_until or new_intervals.agg(F.max("last_ts")).first()[0]
        )
        cutoff = max(
            filter(None, [previous_cutoff, latest_ts and latest_ts.isoformat()]),
            default=None,
        )
        # Also recompute centers with no new posts that crossed the inactivity threshold since the last batch.
        newly_overdue = self.stretches.versions.read().filter(
            self._overdue(cutoff) & ~self._overdue(previous_cutoff)
        )
        affected_keys = materialize(
            new_intervals.select(*_CENTER_KEYS)
            .union(newly_overdue.select(*_CENTER_KEYS))
            .distinct()
        )
        alerts_df = self._silences(self.stretches.read(like=affected_keys), cutoff)
        self.alerts.put(
            batch_id, alerts_df, cleared=affected_keys, notes={"now": cutoff}
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("bucket")

    def _unite(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, _CENTER_KEYS, self.patience)

    def _overdue(self, cutoff: str | None) -> Column:
        return F.col("last_ts") < F.lit(cutoff).cast(TIME) - F.lit(self.patience)

    def _silences(self, intervals: DataFrame, cutoff: str | None) -> DataFrame:
        resumed_ts = F.lead("first_ts").over(
            Window.partitionBy("center_id").orderBy("first_ts")
        )
        gaps = intervals.withColumn("resumed_ts", resumed_ts).filter(
            F.col("resumed_ts").isNotNull() | self._overdue(cutoff)
        )
        return gaps.withColumnRenamed("last_ts", "last_post_ts")


def stream_center_silences(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the log and return all inactivity alerts as of the end of the run date's month."""
    next_month = (settings.month_start + timedelta(days=31)).replace(day=1)
    stream = CenterSilences(
        spark, settings=settings, observed_until=datetime.combine(next_month, time.min)
    )
    return stream.replay(Tables(spark, source).log)
