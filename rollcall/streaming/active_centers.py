"""Streaming reports on posting activity by center: a daily leaderboard and active center counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start
from rollcall.operators.counting import count_by, sum_by
from rollcall.operators.picks import top_n_per_group
from rollcall.plans.activity import post_count_ordering, posts
from rollcall.plans.centers import labelled_centers
from rollcall.runtime import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sources.schemas import DATE, INT, LONG, TEXT, struct_of
from rollcall.sources.tables import Source, Tables
from rollcall.streaming.job import LogStream


class Leaderboard(LogStream):
    """Maintains the ``leaderboard`` table: the top centers by stored post count for each log date.

    Spark's state store tracks a count per center and date and emits the updated counts. Counts never
    decrease, so only the previous top N and the updated centers need to be ranked.
    """

    columns = ("log_date", "menu", "action", "center")
    places = 20

    @property
    def leaders(self) -> PartitionedBatchTable:
        schema = struct_of(
            log_date=DATE, center_id=LONG, doc_count=LONG, position=INT, month=DATE
        )
        return self.table("leaderboard", schema, "month")

    def prepare(self, log: DataFrame) -> DataFrame:
        return count_by(
            posts(log, self.settings), ["log_date", "center_id"], "doc_count"
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Evaluating the batch commits the state store, so materialize it even when the micro-batch is a retry.
        updates = materialize(batch_df).withColumns(
            {"position": F.lit(None), "month": month_start("log_date")}
        )
        self.leaders.merge(batch_id, updates, self._rank)

    def result(self) -> DataFrame:
        return self.leaders.read().drop("month")

    def _rank(self, candidates: DataFrame) -> DataFrame:
        latest_counts = candidates.groupBy("month", "log_date", "center_id").agg(
            F.max("doc_count").alias("doc_count")
        )
        return top_n_per_group(
            latest_counts, ["log_date"], post_count_ordering(), self.places
        )


class ActiveCenters(LogStream):
    """Maintains the ``active_center`` table: the number of centers that posted, by log date and kind.

    Each center is counted when its first post for a date arrives, using its kind at that time.
    """

    columns = ("log_date", "menu", "action", "center")

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        settings: Settings = DEFAULTS,
        *,
        source: Source,
    ) -> None:
        super().__init__(spark, target, settings)
        self._centers = labelled_centers(Tables(spark, source), settings)

    @property
    def report(self) -> PartitionedBatchTable:
        schema = struct_of(log_date=DATE, kind=TEXT, center_count=LONG, month=DATE)
        return self.table("active_center", schema, "month")

    def prepare(self, log: DataFrame) -> DataFrame:
        return posts(log, self.settings).select("log_date", "center_id")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        newly_active = self.table("posters", batch_df.schema, "log_date").append_unseen(
            batch_id, batch_df, "center_id"
        )
        labelled = newly_active.join(self._centers, "center_id").withColumn(
            "month", month_start("log_date")
        )
        keys = ["month", "log_date", "kind"]
        self.report.merge(
            batch_id,
            count_by(labelled, keys, "center_count"),
            lambda counts: sum_by(counts, keys),
        )

    def result(self) -> DataFrame:
        return self.report.read().drop("month")


def stream_top_active_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the log and return the top 20 centers by post count for each day."""
    return Leaderboard(spark, settings=settings).replay(Tables(spark, source).log)


def stream_active_center(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the log and return daily active center counts by kind."""
    tables = Tables(spark, source)
    return ActiveCenters(spark, settings=settings, source=tables).replay(tables.log)
