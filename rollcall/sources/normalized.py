"""Denormalize the service and shop source tables into the report input tables.

The database stores countries, center types, addresses, teachers and parents in separate tables,
and the shop tables use their export headers as column names. The input tables are pre-joined so
that the joins run once rather than in every report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.joins import join_lookup_table
from rollcall.sources.schemas import LONG, SCHEMAS, TEXT, enforce_schema, struct_of
from rollcall.sources.shop_exports import HEADERS, export_schema, normalize_column_names


def _schema_without(table: str, *excluded_columns: str) -> StructType:
    return StructType(
        [field for field in SCHEMAS[table] if field.name not in excluded_columns]
    )


STORED_SCHEMAS = {
    "address_country": struct_of(id=LONG, alpha2=TEXT),
    "centers_type": struct_of(id=LONG, name=TEXT),
    "centers_portal_center": struct_of(id=LONG, code=TEXT),
    "centers_center": _schema_without(
        "centers_center", "type_name", "portal_code", "addresses"
    ),
    "centers_center_address": struct_of(
        center_id=LONG, country_id=LONG, state=TEXT, city=TEXT
    ),
    "centers_admin": SCHEMAS["centers_admin"],
    "users_user": _schema_without("users_user", "alpha2").add("country_id", LONG),
    "teachers_teacher": struct_of(id=LONG, user_id=LONG),
    "employments_employment": _schema_without("employments_employment", "user_id"),
    "families_parent": struct_of(id=LONG, user_id=LONG),
    "families_child": _schema_without("families_child", "user_id"),
    "enrollments_enrollment": SCHEMAS["enrollments_enrollment"],
    "push_device": SCHEMAS["push_device"],
    **{export: export_schema(export) for export in HEADERS},
}

# The activity log is not stored in the database.
ASSEMBLED_TABLES = tuple(table for table in SCHEMAS if table != "activity_log")


def assemble_table(table: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build one input table, using ``read_table`` to load source tables declared in ``STORED_SCHEMAS``."""
    match table:
        case "centers_center":
            df = _centers(read_table)
        case "users_user":
            df = _join_lookup_column(
                read_table(table), "country_id", read_table("address_country"), "alpha2"
            )
        case "employments_employment":
            df = _with_user_id(
                read_table(table), "teacher_id", read_table("teachers_teacher")
            )
        case "families_child":
            df = _with_user_id(
                read_table(table), "parent_id", read_table("families_parent")
            )
        case "order_item":
            df = normalize_column_names(read_table("item"), "item")
        case "order_table" | "refund":
            df = normalize_column_names(read_table(table), table)
        case "workspace":
            df = _assemble_workspaces(read_table)
        case _:
            df = read_table(table)
    return enforce_schema(df, table)


def _join_lookup_column(
    df: DataFrame, join_key: str, lookup: DataFrame, output_column: str
) -> DataFrame:
    """Left-join a lookup, checking its size first: the database has no size estimates and the country key is skewed."""
    return join_lookup_table(
        df, lookup.toDF(join_key, output_column), [join_key], "left"
    )


def _with_user_id(df: DataFrame, foreign_key: str, people: DataFrame) -> DataFrame:
    """Add ``user_id`` from ``people``. Orphaned foreign keys become null, and the extracts drop those rows."""
    lookup = people.toDF("_person", "user_id")
    return df.join(lookup, F.col(foreign_key) == F.col("_person"), "left").withColumn(
        foreign_key, F.col("_person")
    )


def _centers(read_table: Callable[[str], DataFrame]) -> DataFrame:
    addresses = (
        _join_lookup_column(
            read_table("centers_center_address"),
            "country_id",
            read_table("address_country"),
            "alpha2",
        )
        .groupBy("center_id")
        .agg(F.sort_array(F.collect_list(F.struct("alpha2", "state", "city"))))
    )
    with_type = _join_lookup_column(
        read_table("centers_center"), "type_id", read_table("centers_type"), "type_name"
    )
    with_code = _join_lookup_column(
        with_type,
        "portal_center_id",
        read_table("centers_portal_center"),
        "portal_code",
    )
    return with_code.join(addresses.toDF("id", "addresses"), "id", "left")


def _assemble_workspaces(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Join each draft's settings to all its snapshots. The step table stores them once, without timestamps."""
    snapshots = normalize_column_names(read_table("workspace_info"), "workspace_info")
    steps = normalize_column_names(
        read_table("workspace_step"), "workspace_step"
    ).distinct()
    return snapshots.join(steps, "workspace_id", "left")
