"""Cascade account deletions to the extracted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.columns import union_all
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import join_lookup_table
from rollcall.runtime import run_concurrently, new_work_dir
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sinks.tables import table_path, write_table
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.tables import Source, Tables

# Tables whose rows are deleted along with the owning account.
_USER_OWNED_TABLES = (
    "centers_admin",
    "employments_employment",
    "families_child",
    "push_device",
)

# Columns to set to null in tables whose rows are retained. The first column is the account id.
_COLUMNS_TO_ANONYMIZE = {
    "activity_log": ("user_id", "message"),
    "order_item": ("user_id", "username"),
    "order_table": ("user_id", "user_username"),
    "centers_center": ("main_admin_user_id",),
}

PURGED_TABLES = (
    *_USER_OWNED_TABLES,
    "enrollments_enrollment",
    "workspace",
    *_COLUMNS_TO_ANONYMIZE,
)


def deleted_account_purge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write copies of the tables with deleted accounts' data purged, and return per-table statistics.

    Links, devices, children and their enrollments, and all states of drafts are deleted. Log events, sales
    and centers are retained with their account fields set to null. ``target`` must not contain the input.
    """
    tables = Tables(spark, source)
    tables.open("users_user", *PURGED_TABLES)
    output_dir = target or new_work_dir(spark, "purged")
    for name in PURGED_TABLES:
        if HadoopDirectory(spark, table_path(output_dir, f"{name}.parquet")).holds_any(
            tables[name].inputFiles()
        ):
            raise ValueError(f"The purged {name} would overwrite its own input")

    def purge_table(name: str) -> DataFrame:
        flagged_df = _flag_deleted_account_rows(tables, name)
        is_affected = F.col("_hit").isNotNull()
        if name in _COLUMNS_TO_ANONYMIZE:
            purged_df = flagged_df.withColumns(
                {c: F.when(~is_affected, F.col(c)) for c in _COLUMNS_TO_ANONYMIZE[name]}
            )
        else:
            purged_df = flagged_df.filter(~is_affected)
        written_df = write_table(
            purged_df.select(*SCHEMAS[name].names), output_dir, f"{name}.parquet"
        )
        affected_count = flagged_df.filter(is_affected).count()
        row_count = F.count("*")
        return written_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(0 if name in _COLUMNS_TO_ANONYMIZE else affected_count)
            .cast("long")
            .alias("removed"),
            F.lit(affected_count if name in _COLUMNS_TO_ANONYMIZE else 0)
            .cast("long")
            .alias("blanked"),
            row_count.alias("row_count"),
            sum(row_count - F.count(column) for column in written_df.columns).alias(
                "null_cells"
            ),
        )

    return union_all(*run_concurrently(spark, purge_table, PURGED_TABLES))


def _flag_deleted_account_rows(tables: Tables, table_name: str) -> DataFrame:
    """Set ``_hit`` on rows linked to deleted accounts. The table is not shuffled if there are few such accounts."""
    df = tables[table_name]
    if table_name == "enrollments_enrollment":
        keys_df = (
            _flag_deleted_account_rows(tables, "families_child")
            .filter("_hit")
            .select(F.col("id").alias("child_id"))
        )
    elif table_name == "workspace":
        keys_df = (
            _mark(df, _find_deleted_account_ids(tables, df, "user_pk"))
            .filter("_hit")
            .select("workspace_id")
            .distinct()
        )
    else:
        keys_df = _find_deleted_account_ids(
            tables, df, _COLUMNS_TO_ANONYMIZE.get(table_name, ("user_id",))[0]
        )
    return _mark(df, keys_df)


def _find_deleted_account_ids(tables: Tables, df: DataFrame, id_col: str) -> DataFrame:
    account_ids = tables.users.select(F.col("id").alias(id_col))
    return (
        filter_not_null(df, id_col)
        .select(id_col)
        .distinct()
        .join(account_ids, id_col, "left_anti")
    )


def _mark(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return join_lookup_table(
        df, keys_df.withColumn("_hit", F.lit(True)), keys_df.columns, "left"
    )
