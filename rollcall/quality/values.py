"""Checks for values that are probably incorrect but that the reports use as is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import day_of, days_between
from rollcall.functions.labels import normalize_text
from rollcall.functions.rules import is_unapproved, was_approved
from rollcall.operators.columns import union_all, union_tagged
from rollcall.operators.counting import count_by, filter_not_null
from rollcall.operators.picks import first_per_key
from rollcall.plans.activity import posts
from rollcall.runtime import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables

# Categorical columns that the reports filter or group by, keyed by table.
CATEGORY_COLUMNS = {
    "centers_center": ("kind",),
    "users_user": ("type", "alpha2"),
    "push_device": ("push_type", "os"),
    "activity_log": ("menu", "action"),
    "order_item": ("product_status",),
    "refund": ("status",),
    "workspace": ("in_cart", "device_os"),
}


def category_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Find category values that differ from a more frequent one only in case or spaces, with row counts.

    The reports use exact matching, so ``APNS`` is counted as Android and ``Report`` is not counted as a post.
    """
    tables = Tables(spark, source)
    tables.open(*CATEGORY_COLUMNS)

    def unpivot_categories(table: str) -> DataFrame:
        column_names = F.lit(
            [f"{table}.{column}" for column in CATEGORY_COLUMNS[table]]
        )
        values_by_column = F.map_from_arrays(
            column_names, F.array(*CATEGORY_COLUMNS[table])
        )
        return tables[table].select(
            F.explode(values_by_column).alias("column_name", "value")
        )

    counts = count_by(
        union_all(*map(unpivot_categories, CATEGORY_COLUMNS)),
        ["column_name", "value"],
        "row_count",
    )
    variants = materialize(counts.withColumn("plain", normalize_text("value")))
    group_keys = ["column_name", "plain"]
    most_frequent = first_per_key(
        variants, group_keys, [-F.col("row_count"), "value"], [*group_keys, "value"]
    )
    return (
        variants.join(
            most_frequent.withColumnRenamed("value", "usual_value"), group_keys
        )
        .filter(F.col("value") != F.col("usual_value"))
        .select("column_name", "value", "usual_value", "row_count")
    )


def stay_contradictions(spark: SparkSession, source: Source) -> DataFrame:
    """Find employments and enrollments whose approval flag and dates conflict, with the first failed check.

    Active users are derived from the dates and leavers from the flag, so these records also make the
    reports inconsistent with each other.
    """
    tables = Tables(spark, source)
    has_left = F.col("date_left").isNotNull()
    problem = (
        F.when(F.col("date_left") < F.col("date_approved"), "left_before_approval")
        .when(F.col("is_approved") & ~was_approved(), "approved_without_date")
        .when(F.col("is_approved") & has_left, "approved_after_leaving")
        .when(is_unapproved() & was_approved() & ~has_left, "ended_without_date")
    )
    memberships = union_tagged(
        {"teacher": tables.employments, "child": tables.enrollments}, "role"
    )
    check_results = memberships.select(
        "role", F.col("id").alias("stay_id"), "center_id", problem.alias("problem")
    )
    return filter_not_null(check_results, "problem")


def late_posts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count late-arriving posts, and centers whose posts were all late, by event date.

    The active-center report reads a single day's log, so this shows what it misses on a given run date.
    """
    timestamped_posts = filter_not_null(
        posts(Tables(spark, source).log, settings), "ts"
    )
    delay_days = days_between("ts", "log_date").alias("delay")
    daily_center_stats = (
        timestamped_posts.select(
            "event_id", "center_id", day_of("ts").alias("event_date"), delay_days
        )
        .distinct()
        .groupBy("event_date", "center_id")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("delay") > 0).alias("late"),
            F.max("delay").alias("delay"),
        )
    )
    return daily_center_stats.groupBy("event_date").agg(
        F.sum("posts").alias("posts"),
        F.sum("late").alias("late_posts"),
        F.max("delay").alias("max_delay_days"),
        F.count("*").alias("centers"),
        F.count_if(F.col("late") == F.col("posts")).alias("late_centers"),
    )
