"""Write documents to a search index directly from the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.runtime import prepare_python_workers, stage
from rollcall.sinks.documents import with_json_source
from rollcall.sinks.receivers import Document, DocumentSink, send_documents
from rollcall.sources.search_index import DEFAULT_READERS, read_index

RETRY_DELAYS = (1, 4, 16)

_GROUPING_BYTES = 8 << 20


class IndexReplacementResult(NamedTuple):
    sent: int
    removed: int


def upsert_documents(
    documents: DataFrame,
    sink: DocumentSink,
    senders: int | None = None,
    retry_delays: Sequence[float] = RETRY_DELAYS,
) -> int:
    """Upsert all documents and return the number sent. Any permanently rejected document fails the job.

    Documents have explicit ids, so task retries and reruns are idempotent. ``senders`` sets the
    number of tasks writing to the sink, to keep a large cluster from overloading it.

    Documents may be in any order. Each task groups them by index, a few megabytes at a time,
    so that each request targets only a few indices.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = _group_by_index(batches, sink.max_documents)
        docs = (
            Document(*row)
            for batch in grouped
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        yield pa.record_batch({"sent": [send_documents(sink, docs, retry_delays)]})

    prepare_python_workers(documents.sparkSession)
    serialized = with_json_source(documents)
    if senders is not None:
        serialized = serialized.repartition(senders, "_index", "_id")
    return (
        serialized.mapInArrow(send_partition, "sent long").agg(F.sum("sent")).first()[0]
        or 0
    )


def replace_index(
    documents: DataFrame, index: str, sink: DocumentSink, senders: int | None = None
) -> IndexReplacementResult:
    """Replace the contents of ``index`` with ``documents``, which may be empty.

    Documents are upserted first, so the index is never temporarily empty, and all other ids are then deleted.
    Stale ids come from the index itself rather than a previous run, so a rerun repairs any inconsistent state.
    ``documents`` is read twice and must not change between reads.
    """
    sent_count = upsert_documents(
        documents.withColumn("_index", F.lit(index)), sink, senders
    )
    existing = read_index(
        documents.sparkSession,
        sink,
        index,
        senders or DEFAULT_READERS,
        with_source=False,
    )
    stale = stage(
        existing.join(documents.select(F.col("_id").cast("string")), "_id", "left_anti")
    )
    return IndexReplacementResult(sent_count, upsert_documents(stale, sink, senders))


def _group_by_index(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer batches and sort them by index. The sort is stable, so changes to a document keep their order."""
    for first_batch in batches:
        if len(first_batch["_index"].unique()) == 1:
            yield first_batch
            continue
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _GROUPING_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffer).sort_by("_index").to_batches(
            batch_size
        )
