"""List the published monthly snapshots and compare them across run dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_date_from_name, dated_name
from rollcall.jobs.monthly import REPORTS
from rollcall.sinks.snapshots import SnapshotStore

# The (category, subcategory, count) field names for reports with one document per row.
# In the other reports, every field is a count.
_ROW_FIELDS = {
    "user_count": ("type", "kind", "user_count"),
    "center_count": ("kind", None, "center_count"),
    "device_ver": ("os", "version", "count"),
}


def snapshot_inventory(store: SnapshotStore) -> DataFrame:
    """List each complete report snapshot with its run id, document count and the sum of its counts."""
    names = [name for name in store.names() if name.partition("-")[0] in REPORTS]
    runs = store.spark.createDataFrame(
        [(name, store.written_by(name)) for name in names],
        "index_name string, written_by_run string",
    )
    snapshot_stats = (
        store.read(names)
        .select(
            F.col("_index").alias("index_name"),
            "_id",
            F.inline_outer(_extract_counts()),
        )
        .groupBy("index_name")
        .agg(F.count_distinct("_id").alias("documents"), F.sum("count").alias("total"))
    )
    return runs.join(snapshot_stats, "index_name", "left").fillna(0)


def snapshot_changes(
    store: SnapshotStore, earlier_date: date, later_date: date
) -> DataFrame:
    """Return the published counts that differ between two run dates. A count missing on a date is null.

    The source tables store only current values, so the snapshots are the only history of these counts.
    """
    documents = store.read(
        {
            dated_name(report, day)
            for report in REPORTS
            for day in (earlier_date, later_date)
        }
    )

    def sum_counts_on(run_date: date) -> Column:
        return F.sum(
            F.when(parse_date_from_name("_index") == F.lit(run_date), F.col("count"))
        )

    before = F.col("earlier_count")
    after = F.col("later_count")
    change_type = (
        F.when(before.isNull(), "appeared")
        .when(after.isNull(), "vanished")
        .otherwise("changed")
    )
    return (
        documents.select("_index", F.inline(_extract_counts()))
        .groupBy(_report_name().alias("report"), "category", "subcategory")
        .agg(
            sum_counts_on(earlier_date).alias("earlier_count"),
            sum_counts_on(later_date).alias("later_count"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "report",
            "category",
            "subcategory",
            change_type.alias("change"),
            before,
            after,
        )
        .withColumn("difference", F.zeroifnull(after) - F.zeroifnull(before))
    )


def _report_name() -> Column:
    return F.substring_index("_index", "-", 1)


def _extract_counts() -> Column:
    """Extract a document's counts as an array of (``category``, ``subcategory``, ``count``) structs."""

    def to_struct(category: Column, subcategory: Column, count: Column) -> Column:
        return F.struct(
            category.alias("category"),
            subcategory.alias("subcategory"),
            count.cast("long").alias("count"),
        )

    fields = F.from_json("_source", "map<string,string>")
    report_cases = (
        F.when(
            _report_name() == report,
            F.array(
                to_struct(*(fields[name] if name else F.lit("") for name in names))
            ),
        )
        for report, names in _ROW_FIELDS.items()
    )
    return F.coalesce(
        *report_cases,
        F.transform(
            F.map_entries(fields), lambda kv: to_struct(kv.key, F.lit(""), kv.value)
        ),
    )
