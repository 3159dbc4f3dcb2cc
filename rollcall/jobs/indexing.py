"""Publish large extracts as search index documents and query the indexed log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.definitions import same_result_as
from rollcall.functions.dates import format_timestamp, dated_name
from rollcall.functions.rules import is_create
from rollcall.operators.counting import filter_not_null
from rollcall.plans import extracts
from rollcall.plans.activity import count_posts_by_center, rank_centers
from rollcall.runtime import stage, new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.documents import (
    to_documents,
    to_numbered_documents,
    with_json_source,
)
from rollcall.sinks.receivers import DocumentSink
from rollcall.sinks.search_index import (
    IndexReplacementResult,
    upsert_documents,
    replace_index,
)
from rollcall.sinks.snapshots import SnapshotStore
from rollcall.sources.log_index import INDEX_PREFIX, read_log_index
from rollcall.sources.schemas import TIME
from rollcall.sources.search_index import DEFAULT_READERS
from rollcall.sources.tables import Source, Tables

CENTER_POSTS_INDEX_PREFIX = "center_posts"


def user_documents(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write the user extract as bulk-load files with consecutive ids and return the written documents."""
    index_name = dated_name("users", settings.run_date)
    store = SnapshotStore(spark, target or new_work_dir(spark, "user_documents"))
    users = extracts.users(spark, source)
    timestamp_exprs = {
        field.name: format_timestamp(field.name)
        for field in users.schema
        if field.dataType == TIME
    }
    store.publish(
        index_name,
        to_numbered_documents(
            users.withColumns(timestamp_exprs), index_name, ["user_id"]
        ),
    )

    fields = F.from_json("_source", "user_id long, date_joined string")
    return (
        store.read([index_name])
        .withColumn("fields", fields)
        .select(
            F.col("_index").alias("index_name"),
            F.col("_id").alias("doc_id"),
            "fields.*",
            F.col("_source").alias("source"),
        )
    )


def deliver_devices(tables: Tables, sink: DocumentSink, settings: Settings) -> int:
    """Upsert all devices into the run date's index, keyed by id, and return the number sent."""
    documents = to_documents(
        tables.devices, dated_name("devices", settings.run_date), F.col("id")
    )
    return upsert_documents(documents, sink)


def publish_members(
    tables: Tables, sink: DocumentSink, settings: Settings, user_types: Sequence[str]
) -> IndexReplacementResult:
    """Replace the run date's members index with reportable users of the given types, numbered in user id order."""
    name = dated_name("members", settings.run_date)
    members = extracts.filter_reportable_users(tables.users).filter(
        F.col("type").isin(list(user_types))
    )
    documents = to_numbered_documents(
        members.select("user_id", "username", "type", "last_login"), name, ["user_id"]
    )
    return replace_index(documents, name, sink)


def top_centers_in_index(
    spark: SparkSession,
    service: DocumentSink,
    settings: Settings,
    prefix: str = INDEX_PREFIX,
    readers: int = DEFAULT_READERS,
) -> DataFrame:
    """Rank centers by post count in a single scan of the run date's log index.

    Every row includes ``unreadable_posts``, the number of posts left unattributed because their center is not an integer.
    """
    log = read_log_index(spark, service, settings.run_date, prefix, readers)
    post_events = log.filter(is_create() & F.col("menu").isin(*settings.post_menus))
    counts = stage(
        post_events.groupBy(F.col("center").alias("center_id")).agg(
            F.count("*").alias("doc_count")
        )
    )
    unattributed_count = sum(
        row.doc_count for row in counts.filter(F.col("center_id").isNull()).collect()
    )
    ranked_centers = rank_centers(filter_not_null(counts, "center_id"), settings)
    return ranked_centers.withColumn(
        "unreadable_posts", F.lit(unattributed_count).cast("long")
    )


def center_post_documents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each center's post count for the run date as a document keyed by center id."""
    return with_json_source(
        _build_center_post_documents(Tables(spark, source), settings)
    )


@same_result_as(center_post_documents)
def publish_center_posts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write the center post documents as the run date's snapshot, overwriting any existing one, and read it back."""
    index_name = dated_name(CENTER_POSTS_INDEX_PREFIX, settings.run_date)
    store = SnapshotStore(
        spark, target or new_work_dir(spark, CENTER_POSTS_INDEX_PREFIX)
    )
    store.publish(
        index_name, _build_center_post_documents(Tables(spark, source), settings)
    )
    return store.read([index_name])


def _build_center_post_documents(tables: Tables, settings: Settings) -> DataFrame:
    counts = count_posts_by_center(tables, settings)
    return to_documents(
        counts,
        dated_name(CENTER_POSTS_INDEX_PREFIX, settings.run_date),
        F.col("center_id"),
    )
