"""Device reports for active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import platform_label
from rollcall.functions.rules import is_recent
from rollcall.operators.counting import count_by, filter_not_null
from rollcall.operators.picks import last_per_key
from rollcall.plans.activity import active_user_roster
from rollcall.runtime import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def active_user_device_ver(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active users' devices by platform and OS version, to help decide which versions to support."""
    tables = Tables(spark, source)
    devices = filter_not_null(tables.devices, "push_type").select(
        "user_id",
        platform_label("push_type").alias("platform"),
        F.col("os").alias("version"),
    )
    version_counts = materialize(
        count_by(devices, ["user_id", "platform", "version"], "devices")
        .join(active_user_roster(spark, tables, settings), "user_id", "left_semi")
        .groupBy("platform", "version")
        .agg(F.sum("devices").alias("devices"), F.count("*").alias("users"))
    )
    # Safe to broadcast: there are only two platforms.
    totals = F.broadcast(
        version_counts.groupBy("platform").agg(F.sum("devices").alias("on_platform"))
    )
    share = F.col("devices") / F.col("on_platform")
    return version_counts.join(totals, "platform").select(
        *version_counts.columns, share.alias("platform_share")
    )


def push_audience(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest signed-in device for each subscribed user with a recent login."""
    tables = Tables(spark, source)
    is_signed_in = F.col("last_logout").isNull() | (
        F.col("last_logout") < F.col("last_login")
    )
    eligible_devices = filter_not_null(
        tables.devices, "push_type", "last_login"
    ).filter(is_signed_in)
    latest_devices = last_per_key(
        eligible_devices.drop("os", "last_logout"), ["user_id"], ["last_login", "id"]
    )
    subscribers = tables.users.filter(
        F.col("subscription") & is_recent("last_login", settings)
    )
    return (
        subscribers.select(F.col("id").alias("user_id"), "alpha2")
        .join(latest_devices, "user_id")
        .select(
            "user_id",
            "alpha2",
            F.col("id").alias("device_id"),
            platform_label("push_type").alias("platform"),
            "app_version",
        )
    )
