"""Streaming read counts per post."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import day_of
from rollcall.functions.rules import is_post
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import salted_join
from rollcall.operators.temporal import count_following
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sources.schemas import DATE, FLAG, LONG, TIME, struct_of
from rollcall.sources.tables import Source, Tables
from rollcall.streaming.job import LogStream


class PostReads(LogStream):
    """Maintains the ``post_reads`` table: each post's read count for its first 24 hours.

    A read may arrive before its post, so both are persisted in the ``events`` table. Each micro-batch
    recomputes counts only for the posts it references, using events from the same and adjacent dates.
    """

    columns = ("event_id", "ts", "menu", "action", "center", "post_id")

    @property
    def events(self) -> PartitionedBatchTable:
        schema = struct_of(
            event_id=LONG,
            post_id=LONG,
            center=LONG,
            ts=TIME,
            is_read=FLAG,
            event_date=DATE,
        )
        return self.table("events", schema, "event_date")

    @property
    def tallies(self) -> KeyedTable:
        schema = struct_of(
            event_id=LONG,
            post_id=LONG,
            center_id=LONG,
            posted_ts=TIME,
            posted_date=DATE,
            read_count=LONG,
            first_read_ts=TIME,
        )
        return self.keyed_table("post_reads", schema, "posted_date", "event_id")

    def prepare(self, log: DataFrame) -> DataFrame:
        is_read = F.col("action") == "read"
        post_events = filter_not_null(log, "post_id", "ts").filter(
            is_read | is_post(self.settings)
        )
        return post_events.withColumns(
            {"is_read": is_read, "event_date": day_of("ts")}
        ).drop("menu", "action")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_events = self.events.append_unseen(batch_id, batch_df, "event_id")
        if self.tallies.has(batch_id):
            return
        min_post_id, max_post_id = new_events.agg(
            F.min("post_id"), F.max("post_id")
        ).first()
        in_range = F.col("post_id").between(F.lit(min_post_id), F.lit(max_post_id))
        # A read may match a post from the previous day, and a post may have reads on the next day.
        posts = self.events.read(self._days_around(new_events, [-1, 0])).filter(
            in_range & ~F.col("is_read")
        )
        reads = self.events.read(self._days_around(new_events, [-1, 0, 1])).filter(
            in_range & F.col("is_read")
        )
        affected_posts = salted_join(
            posts, new_events.select("post_id").distinct(), ["post_id"], "left_semi"
        )

        anchors = affected_posts.select(
            "event_id", "post_id", "center", "ts", "event_date"
        )
        read_counts = count_following(
            anchors, reads, "post_id", "ts", timedelta(hours=24)
        )
        self.tallies.put(batch_id, read_counts.toDF(*self.tallies.schema.names))

    def result(self) -> DataFrame:
        return self.tallies.read().drop("posted_date")

    def _days_around(self, events: DataFrame, offsets: list[int]) -> set[str]:
        date_offsets = (
            events.select("event_date")
            .distinct()
            .withColumn("offset", F.explode(F.lit(offsets)))
        )
        return self.events.partitions_of(
            date_offsets.withColumn("event_date", F.date_add("event_date", "offset"))
        )


def stream_post_reads(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the log and return each post's read count and first read timestamp within 24 hours of posting."""
    return PostReads(spark, settings=settings).replay(Tables(spark, source).log)
