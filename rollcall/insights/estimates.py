"""Approximate metrics from bounded-size sketches, for when exact counts over the log are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import days_between, month_start, week_start
from rollcall.insights.stays import get_approved_stays
from rollcall.operators.counting import filter_not_null
from rollcall.plans.centers import labelled_centers
from rollcall.runtime import materialize, new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.tables import write_partitions
from rollcall.sources.tables import Source, Tables

# Sketches with 2**14 entries have a standard error of 0.8%, so a 5% error is six standard deviations.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

_MERGE_SALT_BUCKETS = 256


def store_daily_sketches(log: DataFrame, target: str) -> DataFrame:
    """Write daily HyperLogLog sketches of users and centers, and return the sketches for all stored days.

    Only partitions for dates in ``log`` are overwritten, so a daily run can pass just the latest day.
    """
    sketches = log.groupBy("log_date").agg(
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("center", _SKETCH_BITS).alias("centers"),
    )
    return write_partitions(sketches, target, "daily_sketches", "log_date")


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and centers per day, week and month."""
    period_starts = F.array("log_date", week_start("log_date"), month_start("log_date"))
    periods = F.explode(
        F.map_from_arrays(F.lit(["day", "week", "month"]), period_starts)
    )
    return (
        sketches.select(periods.alias("grain", "period_start"), "users", "centers")
        .groupBy("grain", "period_start")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("users", "centers")
            )
        )
    )


def approx_active_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct users and centers per day, week and month from stored daily sketches."""
    target = target or new_work_dir(spark, "active_counts")
    return estimate_period_counts(
        store_daily_sketches(Tables(spark, source).log, target)
    )


def approx_returning_users(spark: SparkSession, source: Source) -> DataFrame:
    """For each pair of weeks, estimate the number of users active in both.

    The log is scanned once to build one sketch per week. Later steps scale only with the number of weeks.
    """
    log = filter_not_null(Tables(spark, source).log, "user_id")
    sketches = (
        log.groupBy(week_start("log_date").alias("week"), _merge_salt())
        .agg(F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
        .groupBy("week")
        .agg(F.theta_union_agg("users", _SKETCH_BITS).alias("users"))
    )
    weeks_before = F.collect_list("week").over(
        Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    )
    weeks = materialize(sketches.withColumn("weeks_before", weeks_before))

    first_weeks = weeks.select(
        F.col("week").alias("first_week"), F.col("users").alias("first")
    )
    later_weeks = weeks.select(
        F.explode("weeks_before").alias("first_week"),
        F.col("week").alias("later_week"),
        F.col("users").alias("later"),
    )
    first_users = F.theta_sketch_estimate("first")
    returning_users = F.least(
        F.theta_sketch_estimate(F.theta_intersection("first", "later")), first_users
    )
    return first_weeks.join(later_weeks, "first_week").select(
        "first_week",
        "later_week",
        first_users.alias("first_users"),
        returning_users.alias("both_users"),
    )


def approx_busy_centers(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find centers that account for at least ``min_share`` of a month's log rows, using one sketch per month.

    The result includes all such centers and none below half that share. The frequent-items sketch has
    a maximum error of 3.5 / sketch_size of the row count. It is sized to limit that error to a quarter
    of ``min_share``, and the filter threshold is three quarters of ``min_share``.
    """
    sketch_size = math.ceil(4 * 3.5 / min_share)
    top_k = math.ceil(2 / min_share)
    log = filter_not_null(Tables(spark, source).log, "center")
    monthly_top_k = (
        log.groupBy(month_start("log_date").alias("log_month"), _merge_salt())
        .agg(
            F.expr(f"approx_top_k_accumulate(center, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("log_month")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
            ).alias("busiest"),
            F.sum("rows").alias("month_rows"),
        )
    )
    candidates = monthly_top_k.select(
        "log_month",
        F.inline("busiest").alias("center_id", "row_estimate"),
        "month_rows",
    )
    return candidates.filter(
        F.col("row_estimate") >= 0.75 * min_share * F.col("month_rows")
    )


def approx_stay_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p25, p50 and p90 duration in days of completed stays, by role and center kind."""
    tables = Tables(spark, source)
    quantiles = {"p25_days": 0.25, "p50_days": 0.5, "p90_days": 0.9}
    duration_days = days_between("date_approved", "date_left")
    duration_quantiles = F.percentile_approx(
        duration_days, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        get_approved_stays(tables)
        .filter(F.col("date_left") >= F.col("date_approved"))
        .join(labelled_centers(tables, settings), "center_id")
        .groupBy("role", "kind")
        .agg(F.count("*").alias("stays"), duration_quantiles.alias("days"))
        .select(
            "role",
            "kind",
            "stays",
            *(F.col("days")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _merge_salt() -> Column:
    """Return a salt key for two-stage aggregation, since one task cannot merge a month of per-file sketches."""
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
