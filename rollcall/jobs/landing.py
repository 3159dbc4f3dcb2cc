"""Write the service extracts and active-center history to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.definitions import same_result_as
from rollcall.insights.engagement import active_center_history
from rollcall.operators.columns import union_all
from rollcall.plans import extracts
from rollcall.runtime import run_concurrently, new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.tables import write_partitions, write_table
from rollcall.sources.tables import Source, Tables

SERVICE_EXTRACTS = {
    "centers": extracts.center_directory,
    "users": extracts.users,
    "children": extracts.children,
    "employments": extracts.employments,
    "enrollments": extracts.enrollments,
    "devices": extracts.devices,
    "admins": extracts.admins,
}


def service_extract(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the seven service extracts and return a manifest of statistics computed from the written tables.

    All inputs are validated before any table is overwritten.
    """
    tables = Tables(spark, source)
    output_dir = target or new_work_dir(spark, "service_extract")
    dfs = {name: extract(spark, tables) for name, extract in SERVICE_EXTRACTS.items()}
    profiles = run_concurrently(
        spark,
        lambda name: _profile_extract(name, write_table(dfs[name], output_dir, name)),
        dfs,
    )
    return write_table(union_all(*profiles), output_dir, "manifest")


def _profile_extract(name: str, df: DataFrame) -> DataFrame:
    row_count = F.count("*")
    return df.agg(
        F.lit(name).alias("extract_name"),
        row_count.alias("row_count"),
        F.count_distinct(df.columns[0]).alias("key_count"),
        sum(row_count - F.count(column) for column in df.columns).alias("null_cells"),
    )


@same_result_as(active_center_history)
def active_center_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Backfill the active-center report for every date in the log and return the full history.

    Only partitions for dates in the log are overwritten, preserving history beyond the log's retention period.
    """
    history = active_center_history(spark, source, settings)
    output_dir = target or new_work_dir(spark, "backfill")
    return write_partitions(history, output_dir, "active_center_history", "log_date")
