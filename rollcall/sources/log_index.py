"""The activity log as a search service keeps it: one index per day, such as ``log-2024.01.15``."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_date_from_name, dated_name
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sinks.receivers import DocumentSink
from rollcall.sources.log_files import RAW_EVENT_SCHEMA, EVENT_SCHEMA, parse_event
from rollcall.sources.schemas import SCHEMAS, TEXT, struct_of
from rollcall.sources.search_index import DEFAULT_READERS, read_index

INDEX_PREFIX = "logstash"

_DATED_INDEX_PATTERN = r".*(-\d{4}\.\d\d\.\d\d)"


def read_log_index(
    spark: SparkSession,
    client: DocumentSink,
    day: date,
    prefix: str = INDEX_PREFIX,
    readers: int = DEFAULT_READERS,
) -> DataFrame:
    """Read only the index for ``day``, using the ``activity_log`` schema. A missing index yields no rows.

    Missing fields are null; the monthly job only needs ``menu``, ``action`` and ``center``. Numbers may be
    encoded as strings. Values that cannot be cast also become null, and their field names are listed in the extra
    ``unreadable`` column. A missing ``event_id`` defaults to a hash of the index name and document ID.
    """
    documents = read_index(spark, client, dated_name(prefix, day), readers)
    fields = F.from_json("_source", RAW_EVENT_SCHEMA, {"mode": "FAILFAST"})
    return _to_activity_log(documents.withColumn("_source", fields), F.lit(day))


def read_log_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read an index dump (JSON Lines with ``_index``, ``_id``, ``_source``), parsed as in ``read_log_index``.

    If every file or directory in ``path`` is named after its daily index, date filters prune the other days'
    files. Otherwise the date comes from each document's ``_index``. Malformed JSON fails the job.
    """
    names = [
        name
        for name in HadoopDirectory(spark, path).names()
        if not name.startswith((".", "_"))
    ]
    all_dated = names and all(re.match(_DATED_INDEX_PATTERN, name) for name in names)
    index = (
        F.regexp_extract("_metadata.file_path", _DATED_INDEX_PATTERN, 1)
        if all_dated
        else F.col("_index")
    )
    documents = spark.read.schema(
        struct_of(_index=TEXT, _id=TEXT, _source=RAW_EVENT_SCHEMA)
    ).json(path, mode="FAILFAST")
    return _to_activity_log(documents, parse_date_from_name(index))


def _to_activity_log(documents: DataFrame, log_date: Column) -> DataFrame:
    fields = F.col("_source")
    invalid_fields = (
        F.when(
            fields[field.name].isNotNull()
            & fields[field.name].try_cast(field.dataType).isNull(),
            field.name,
        )
        for field in EVENT_SCHEMA
    )
    events = documents.select(
        log_date.alias("log_date"),
        parse_event(fields, F.xxhash64("_index", "_id")).alias("event"),
        F.array_compact(F.array(*invalid_fields)).alias("unreadable"),
    )
    return events.select("*", "event.*").select(
        *SCHEMAS["activity_log"].names, "unreadable"
    )
