"""Referential integrity checks for the source tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.columns import union_all
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.tables import Source, Tables


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the primary key (the first column) of ``target``."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("centers_admin", "center_id", "centers_center"),
    ForeignKey("centers_admin", "user_id", "users_user"),
    ForeignKey("employments_employment", "center_id", "centers_center"),
    ForeignKey("employments_employment", "user_id", "users_user"),
    ForeignKey("enrollments_enrollment", "center_id", "centers_center"),
    ForeignKey("enrollments_enrollment", "child_id", "families_child"),
    ForeignKey("families_child", "user_id", "users_user"),
    ForeignKey("push_device", "user_id", "users_user"),
    ForeignKey("activity_log", "center", "centers_center"),
    ForeignKey("activity_log", "user_id", "users_user"),
    ForeignKey("order_table", "user_id", "users_user"),
    ForeignKey("order_item", "order_id", "order_table"),
    ForeignKey("order_item", "ws_id", "workspace"),
    ForeignKey("refund", "item_id", "order_item"),
    ForeignKey("workspace", "user_pk", "users_user"),
)

_REFERENCED_TABLES = sorted({fk.target for fk in FOREIGN_KEYS})


def link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling references for each foreign key.

    All foreign keys are checked in a single join. Rows are pre-aggregated by id, so a hot key is
    looked up only once. Foreign keys and target tables are encoded as integer indexes until the
    final step to keep the shuffle keys small.
    """
    tables = Tables(spark, source)
    tables.open(*SCHEMAS)
    reference_counts = (
        union_all(*(_select_foreign_keys(tables, fk) for fk in FOREIGN_KEYS))
        .groupBy("number", "target", "id")
        .count()
    )
    primary_keys = (
        union_all(
            *(_select_primary_keys(tables, target) for target in _REFERENCED_TABLES)
        )
        .distinct()
        .withColumn("known", F.lit(True))
    )

    is_dangling = F.col("id").isNotNull() & F.col("known").isNull()
    metrics = (
        reference_counts.join(primary_keys, ["target", "id"], "left")
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("id").isNull(), F.col("count"))).alias("null_rows"),
            F.sum(F.when(is_dangling, F.col("count"))).alias("dangling_rows"),
            F.count_if(is_dangling).alias("missing_ids"),
        )
    )
    fk_names = F.lit([f"{fk.table}.{fk.column}" for fk in FOREIGN_KEYS])
    all_foreign_keys = spark.range(1).select(
        F.posexplode(fk_names).alias("number", "link")
    )
    return all_foreign_keys.join(metrics, "number", "left").drop("number").fillna(0)


def _select_foreign_keys(tables: Tables, fk: ForeignKey) -> DataFrame:
    index_cols = F.lit(FOREIGN_KEYS.index(fk)), F.lit(
        _REFERENCED_TABLES.index(fk.target)
    )
    return (
        tables[fk.table].select(*index_cols, fk.column).toDF("number", "target", "id")
    )


def _select_primary_keys(tables: Tables, target: str) -> DataFrame:
    return (
        tables[target]
        .select(F.lit(_REFERENCED_TABLES.index(target)), SCHEMAS[target].names[0])
        .toDF("target", "id")
    )
