"""Base class for log streaming jobs, providing the file source, checkpointing and run modes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.runtime import new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sinks.tables import table_path
from rollcall.sources.schemas import SCHEMAS


class LogStream(ABC):
    """Streams Parquet log files from an input directory and incrementally updates the tables in ``target``.

    On restart, Spark reruns the uncommitted micro-batch with the same files and batch ID. Each table
    skips batch IDs it has already committed, giving exactly-once results. ``target`` also contains
    the checkpoint and must not be shared with another stream.
    """

    #: The log columns that the stream reads.
    columns: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.target = target or new_work_dir(spark, "stream")
        self.settings = settings
        self._tables: dict[str, PartitionedBatchTable | KeyedTable] = {}

    def prepare(self, log: DataFrame) -> DataFrame:
        """Define the streaming transformations. The output is passed to ``apply`` one micro-batch at a time."""
        return log

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the stream's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, inbox: str, files_per_increment: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start or resume streaming from ``inbox``. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        schema = StructType([SCHEMAS["activity_log"][name] for name in self.columns])
        reader = self.spark.readStream.schema(schema)
        if files_per_increment is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_increment)
        writer = (
            self.prepare(reader.parquet(inbox))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/_progress")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, str(batch_id))
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: str, files_per_increment: int | None = None) -> None:
        """Process all available files, then stop."""
        self.start(inbox, files_per_increment, availableNow=True).awaitTermination()

    def step(self, inbox: str, files_per_increment: int) -> None:
        """Process one micro-batch and stop, leaving the remaining files for a later run."""
        # The first trigger fires immediately, and the query is stopped long before the second.
        query = self.start(inbox, files_per_increment, processingTime="36500 days")
        try:
            while not query.awaitTermination(0.05) and query.lastProgress is None:
                continue
        finally:
            query.stop()

    def replay(self, log: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay a stored log through a new stream and return the result.

        The query is stopped after the first micro-batch, resumed from the checkpoint, and restarted once
        more with no new input, so a replay also exercises checkpoint recovery on this cluster.
        """
        inbox = new_work_dir(self.spark, "inbox")
        rows_per_file = math.ceil(log.count() / num_batches)
        log.select(*self.columns).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(inbox)
        num_files = len(self.spark.read.parquet(inbox).inputFiles())
        files_per_increment, remainder = divmod(
            max(num_files, num_batches), num_batches
        )
        self.step(inbox, files_per_increment + remainder)
        for _ in range(2):
            self.catch_up(inbox, files_per_increment)
        return self.result()

    def table(
        self, name: str, schema: StructType, partition_by: str
    ) -> PartitionedBatchTable:
        """Get or create a partitioned table for this stream."""
        if name not in self._tables:
            self._tables[name] = PartitionedBatchTable(
                self.spark, table_path(self.target, name), schema, partition_by
            )
        return self._tables[name]

    def keyed_table(
        self, name: str, schema: StructType, partition_by: str, key: str
    ) -> KeyedTable:
        """Get or create a keyed table for this stream. Each micro-batch upserts only the keys it contains."""
        if name not in self._tables:
            self._tables[name] = KeyedTable(
                self.spark, table_path(self.target, name), schema, partition_by, key
            )
        return self._tables[name]

    def first_arrivals(self, events: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate events within and across micro-batches, and return the new ones.

        Duplicates share a log date, so only the micro-batch's date partitions and ID range are checked.
        """
        return self.table("events", events.schema, "log_date").append_unseen(
            batch_id, events, "event_id"
        )
