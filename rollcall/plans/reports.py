"""The five reports published every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import platform_label
from rollcall.operators.counting import (
    get_pivot_categories,
    count_by,
    unpivot_counts,
    pivot_counts,
)
from rollcall.plans.activity import active_center_labels, active_users
from rollcall.plans.affiliation import reported_users
from rollcall.plans.centers import center_labels
from rollcall.runtime import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def user_count(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users by user type and center kind, regardless of join date.

    Users are classified as home or abroad by their center's country, not their own. Users without
    a center count as abroad.
    """
    return count_by(
        reported_users(Tables(spark, source), settings), ["type", "kind"], "user_count"
    )


def center_count(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count centers of any status by kind. Centers abroad or with no country share the abroad label."""
    return count_by(
        center_labels(Tables(spark, source), settings), ["kind"], "center_count"
    )


def active_center_row(active_centers: DataFrame, settings: Settings) -> DataFrame:
    """Pivot active center counts into one row: observed kinds by descending count, abroad always last."""
    counts = materialize(count_by(active_centers, ["kind"], "center_count"))
    home_counts = counts.filter(F.col("kind") != settings.abroad_label)
    kinds = get_pivot_categories(home_counts, "kind", [F.desc("center_count"), "kind"])
    return pivot_counts(counts, "kind", "center_count", [*kinds, settings.abroad_label])


def active_center(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count centers that posted on the run date by kind, unpivoting the published row to long format."""
    pivoted = active_center_row(
        active_center_labels(Tables(spark, source), settings), settings
    )
    return unpivot_counts(pivoted, "kind", "center_count")


def active_user_row(
    tables: Tables, active_centers: DataFrame, settings: Settings
) -> DataFrame:
    """Pivot active user counts into one row, with a column per observed user type."""
    counts = materialize(
        count_by(active_users(tables, active_centers, settings), ["type"], "user_count")
    )
    return pivot_counts(
        counts, "type", "user_count", get_pivot_categories(counts, "type", ["type"])
    )


def active_user(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active users by user type, unpivoting the published row to long format."""
    tables = Tables(spark, source)
    pivoted = active_user_row(tables, active_center_labels(tables, settings), settings)
    return unpivot_counts(pivoted, "type", "user_count").drop("position")


def device_counts(tables: Tables) -> DataFrame:
    """Return the device report with each row's raw ``push_type``."""
    return count_by(tables.devices, ["push_type", "os"], "count").select(
        "push_type",
        platform_label("push_type").alias("os"),
        F.col("os").alias("version"),
        "count",
    )


def device_ver(spark: SparkSession, source: Source) -> DataFrame:
    """All registered devices by platform and system version.

    Devices are counted by push type and labelled afterwards, so two Android push services give two
    rows for the same version.
    """
    return device_counts(Tables(spark, source)).drop("push_type")
