"""Tables maintained through incremental batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rollcall.functions.dates import day_of
from rollcall.operators.counting import filter_not_null
from rollcall.plans.activity import posts
from rollcall.settings import DEFAULTS, Settings
from rollcall.shop.records import get_latest_states
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sinks.tables import table_path
from rollcall.sources.schemas import (
    DATE,
    LONG,
    SCHEMAS,
    TIME,
    enforce_schema,
    struct_of,
)


class DailyPosts:
    """Post counts per center and event date. Late-arriving events update the row for their original event date."""

    SCHEMA = struct_of(
        center_id=LONG, event_date=DATE, posts=LONG, first_ts=TIME, last_ts=TIME
    )

    def __init__(
        self, spark: SparkSession, target: str, settings: Settings = DEFAULTS
    ) -> None:
        self.table = KeyedTable(
            spark,
            table_path(target, "daily_posts"),
            self.SCHEMA,
            "event_date",
            "center_id",
        )
        self._settings = settings

    def merge(self, batch_id: str, log: DataFrame) -> None:
        """Merge a batch of complete log days, skipping it if ``batch_id`` was already merged.

        Duplicates of an event share a log date and therefore a batch, so counts can be summed across
        batches without rereading earlier ones. Raises ``ValueError`` if the batch contains a log date already
        merged under another batch id, since that date would be double-counted.
        """
        if self.table.has(batch_id):
            return
        batch_by_date = {
            str(row.log_date): batch_id
            for row in log.select("log_date").distinct().collect()
        }
        merged_by_date = self.table.versions.notes()
        if conflicts := sorted(batch_by_date.keys() & merged_by_date.keys()):
            raise ValueError(
                f"The log of {conflicts[0]} was already merged as batch {merged_by_date[conflicts[0]]!r}"
            )
        timestamped_posts = filter_not_null(
            posts(enforce_schema(log, "activity_log"), self._settings), "ts"
        )
        changes = timestamped_posts.groupBy(
            "center_id", day_of("ts").alias("event_date")
        ).agg(
            F.count_distinct("event_id").alias("posts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        self.table.merge(batch_id, changes, self._add_up, notes=batch_by_date)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(daily_counts: DataFrame) -> DataFrame:
        return daily_counts.groupBy("center_id", "event_date").agg(
            F.sum("posts").alias("posts"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )


class CurrentDrafts:
    """The latest known state of each book draft.

    Each merge reads only ``workspace_id`` and ``modified_at`` within the batch's id range and writes only newer states.
    """

    SCHEMA = StructType([*SCHEMAS["workspace"], StructField("bucket", LONG)])
    _BUCKETS = 8

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = KeyedTable(
            spark,
            table_path(target, "current_drafts"),
            self.SCHEMA,
            "bucket",
            "workspace_id",
        )

    def merge(self, batch_id: str, states: DataFrame) -> None:
        """Upsert drafts, updating existing rows only with newer states. Batches may arrive in any order."""
        if self.table.has(batch_id):
            return
        updates = enforce_schema(states, "workspace").withColumn(
            "bucket", F.pmod("workspace_id", F.lit(self._BUCKETS))
        )
        existing = self.table.read(like=updates).select(
            "workspace_id", F.col("modified_at").alias("known_at")
        )
        is_newer = F.col("known_at").isNull() | (
            F.col("modified_at") > F.col("known_at")
        )
        self.table.put(
            batch_id,
            get_latest_states(updates)
            .join(existing, "workspace_id", "left")
            .filter(is_newer),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
