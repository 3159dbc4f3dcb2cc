"""Read a search index in parallel, directly on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.runtime import prepare_python_workers
from rollcall.sinks.receivers import DocumentSink

DEFAULT_READERS = 8

_COLUMNS = ("_index", "_id", "_source")


def read_index(
    spark: SparkSession,
    client: DocumentSink,
    index: str,
    readers: int = DEFAULT_READERS,
    with_source: bool = True,
) -> DataFrame:
    """Return each document's ``_index``, ``_id`` and ``_source`` as strings. A missing index yields no rows.

    Each of the ``readers`` tasks scans one slice of the index. A partial read fails the job, and a retried task
    rereads its slice from the start, so no documents are lost or duplicated.
    """
    prepare_python_workers(spark)

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id in (
            slice_id for batch in batches for slice_id in batch["id"].to_pylist()
        ):
            for page in client.search(index, slice_id, readers, with_source):
                index_names, ids, sources = zip(*page, strict=True)
                columns = [
                    pa.array(values, pa.string())
                    for values in (index_names, map(str, ids), sources)
                ]
                yield pa.record_batch(columns, names=_COLUMNS)

    slices = spark.range(readers if client.refresh(index) else 0, numPartitions=readers)
    return slices.mapInArrow(
        read_slices, ", ".join(f"{name} string" for name in _COLUMNS)
    )
