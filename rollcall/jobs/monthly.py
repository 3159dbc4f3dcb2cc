"""Publish the five monthly reports as dated snapshots and deliver them to a search service."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import dated_name
from rollcall.plans import reports
from rollcall.plans.activity import active_center_labels, warn_if_centers_are_cut
from rollcall.plans.affiliation import LINK_TABLES
from rollcall.runtime import materialize, run_concurrently, new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.documents import (
    explode_document_fields,
    to_numbered_documents,
    wide_row_to_document,
)
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sinks.receivers import DocumentSink
from rollcall.sinks.search_index import replace_index
from rollcall.sinks.snapshots import SnapshotStore
from rollcall.sinks.tables import table_path
from rollcall.sources.tables import Source, Tables

# Report names, in publication order.
REPORTS = ("user_count", "center_count", "active_center", "active_user", "device_ver")


def snapshot_names(settings: Settings) -> list[str]:
    return [dated_name(report, settings.run_date) for report in REPORTS]


def report_documents(
    report: str, tables: Tables, active_centers: DataFrame, settings: Settings
) -> DataFrame:
    """Compute and materialize one report as documents. Ids are row numbers, so they are deterministic across runs."""
    index_name = dated_name(report, settings.run_date)
    abroad_last = F.col("kind") == settings.abroad_label
    match report:
        case "user_count":
            report_df = reports.user_count(tables.spark, tables, settings)
            return to_numbered_documents(
                report_df, index_name, [abroad_last, "type", "kind"]
            )
        case "center_count":
            report_df = reports.center_count(tables.spark, tables, settings)
            return to_numbered_documents(report_df, index_name, [abroad_last, "kind"])
        case "active_center":
            return wide_row_to_document(
                reports.active_center_row(active_centers, settings), index_name
            )
        case "active_user":
            return wide_row_to_document(
                reports.active_user_row(tables, active_centers, settings), index_name
            )
        case "device_ver":
            report_df = reports.device_counts(tables)
            return to_numbered_documents(
                report_df,
                index_name,
                ["push_type", "version"],
                ["os", "version", "count"],
            )
    raise ValueError(f"Not a monthly report: {report}")


def publish_reports(
    tables: Tables,
    store: SnapshotStore,
    settings: Settings,
    *,
    resume: bool = False,
    run_id: str | None = None,
) -> list[str]:
    """Publish the run date's reports and return the names of the snapshots written.

    By default, a rerun overwrites all five snapshots for its date. With ``resume``, snapshots already
    marked complete in the target are skipped. All reports are computed before any is written, so
    invalid input fails the run without modifying the target.
    """
    names = dict(zip(REPORTS, snapshot_names(settings), strict=True))
    pending = [
        report
        for report in REPORTS
        if not (resume and store.is_complete(names[report]))
    ]
    tables.open(
        "users_user", "centers_center", "push_device", "activity_log", *LINK_TABLES
    )
    active_centers = active_center_labels(tables, settings)
    if {"active_center", "active_user"} <= set(pending):
        active_centers = materialize(active_centers)

    jobs = [
        partial(report_documents, report, tables, active_centers, settings)
        for report in pending
    ]
    if pending:
        jobs.append(partial(warn_if_centers_are_cut, tables, settings))
    results = run_concurrently(tables.spark, lambda job: job(), jobs)
    for report, documents in zip(pending, results[: len(pending)], strict=True):
        store.publish(names[report], documents, run_id)
    return [names[report] for report in pending]


def deliver_reports(
    tables: Tables,
    target: str,
    sink: DocumentSink,
    settings: Settings,
    run_id: str,
    *,
    resume: bool = False,
) -> DataFrame:
    """Publish the reports to ``target``, replace each report's dated index, and return the run's delivery records.

    A delivery record is written only after an index is fully loaded, so an index with a rejected document has no
    record. Each run requires a unique ``run_id``.
    """
    spark = tables.spark
    store = SnapshotStore(spark, target)
    deliveries_dir = HadoopDirectory(spark, _deliveries_path(target, run_id))
    publish_reports(tables, store, settings, resume=resume, run_id=run_id)

    def deliver_snapshot(index_name: str) -> None:
        result = replace_index(store.read([index_name]), index_name, sink, senders=1)
        deliveries_dir.add_record(
            f"{index_name}.json", {"index_name": index_name, **result._asdict()}
        )

    run_concurrently(spark, deliver_snapshot, snapshot_names(settings))
    return delivery_records(spark, target, run_id)


def delivery_records(spark: SparkSession, target: str, run_id: str) -> DataFrame:
    """Return each index delivered by a run, with counts of documents ``sent`` and stale documents ``removed``."""
    deliveries_dir = HadoopDirectory(spark, _deliveries_path(target, run_id))
    paths = [deliveries_dir.path] if deliveries_dir.has(".") else []
    return spark.read.schema("index_name string, sent long, removed long").json(paths)


def _deliveries_path(target: str, run_id: str) -> str:
    return table_path(table_path(target, "deliveries"), run_id)


def monthly_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Run the monthly job and return the published documents, exploded to one row per field."""
    store = SnapshotStore(spark, target or new_work_dir(spark, "monthly_report"))
    return explode_document_fields(
        store.read(publish_reports(Tables(spark, source), store, settings))
    )
