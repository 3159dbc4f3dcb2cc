"""Retention, headcounts and moves between centers for teachers and children."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import (
    day_of,
    days_between,
    month_start,
    calendar_months_between,
)
from rollcall.functions.rules import was_approved
from rollcall.operators.columns import union_all
from rollcall.operators.counting import filter_not_null
from rollcall.operators.ordered import pair_consecutive_rows
from rollcall.plans.centers import labelled_centers
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables

FIRST_CENSUS = date(2018, 1, 1)
RETENTION_HORIZONS = (30, 90, 180, 365)


def get_approved_stays(
    tables: Tables, roles: Sequence[str] = ("teacher", "child")
) -> DataFrame:
    """Union approved employments (role ``teacher``) and enrollments (role ``child``) under a common schema."""
    source_by_role = {
        "teacher": ("employments_employment", "user_id"),
        "child": ("enrollments_enrollment", "child_id"),
    }

    def select_stays(role: str) -> DataFrame:
        table_name, person_id_col = source_by_role[role]
        columns = [
            F.lit(role).alias("role"),
            F.col(person_id_col).alias("person_id"),
            "id",
            "center_id",
        ]
        return (
            tables[table_name]
            .filter(was_approved())
            .select(*columns, "date_approved", "date_left")
        )

    return union_all(*map(select_stays, roles))


def moves(stays: DataFrame) -> DataFrame:
    """Return one row for each pair of a person's consecutive stays where the center changes."""
    valid_stays = filter_not_null(stays, "person_id", "center_id")
    stay_pairs = pair_consecutive_rows(
        valid_stays, ["role", "person_id"], ["date_approved", "id"]
    )
    return stay_pairs.filter(
        F.col("earlier.center_id") != F.col("later.center_id")
    ).select(
        "earlier.person_id",
        F.col("earlier.center_id").alias("from_center_id"),
        F.col("later.center_id").alias("to_center_id"),
        days_between("earlier.date_left", "later.date_approved").alias("gap_days"),
    )


def teacher_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return teacher move counts and the mean gap in days between jobs for each pair of centers.

    The gap is negative if the jobs overlap, and null if the earlier job has not ended.
    """
    moves_df = moves(get_approved_stays(Tables(spark, source), ["teacher"]))
    return moves_df.groupBy("from_center_id", "to_center_id").agg(
        F.count("*").alias("moves"),
        F.count_distinct("person_id").alias("teachers"),
        F.avg("gap_days").alias("mean_gap_days"),
    )


def enrollment_retention(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Compute the enrollment retention rate at each horizon, by approval month and center kind.

    An enrollment is included for a horizon only if that many days have elapsed by the run date,
    which avoids overstating retention for recent cohorts.
    """
    tables = Tables(spark, source)
    enrollments = get_approved_stays(tables, ["child"]).join(
        labelled_centers(tables, settings), "center_id"
    )
    horizon_date = F.date_add(day_of("date_approved"), F.col("horizon_days"))
    is_retained = F.col("date_left").isNull() | (day_of("date_left") > horizon_date)
    return (
        enrollments.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(horizon_date <= F.lit(settings.run_date))
        .groupBy(
            month_start("date_approved").alias("approval_month"), "kind", "horizon_days"
        )
        .agg(F.count("*").alias("observed"), F.count_if(is_retained).alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("observed"))
    )


def center_headcount_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    first_census: date = FIRST_CENSUS,
) -> DataFrame:
    """Count each center's teachers and children as of midnight on the first of each month up to the run date.

    Each stay emits a +1 delta at the first census it covers and a -1 delta at the first it no longer covers.
    Headcounts are the running sum of these deltas, so each stay needs two rows instead of one per month.
    """
    census_ranges = _build_census_ranges(
        get_approved_stays(Tables(spark, source)), first_census, settings.run_date
    )
    deltas = F.stack(F.lit(2), "start", F.lit(1), "stop", F.lit(-1)).alias(
        "census", "step"
    )

    def net_change(role: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col("step")).otherwise(0))

    changes = (
        census_ranges.select("center_id", "role", deltas)
        .groupBy("center_id", "census")
        .agg(
            net_change("teacher").alias("teachers"),
            net_change("child").alias("children"),
        )
    )
    center_window = Window.partitionBy("center_id").orderBy("census")
    headcounts = changes.withColumns(
        {
            "teachers": F.sum("teachers").over(center_window),
            "children": F.sum("children").over(center_window),
            "holds_until": F.lead("census").over(center_window) - 1,
        }
    )
    census_date = F.add_months(F.lit(first_census.replace(day=1)), F.col("census"))
    return (
        headcounts.filter(F.col("teachers") + F.col("children") > 0)
        .withColumn("census", F.explode(F.sequence("census", "holds_until")))
        .select("center_id", census_date.alias("census_date"), "teachers", "children")
    )


def _build_census_ranges(
    stays: DataFrame, first_census: date, end_date: date
) -> DataFrame:
    """Convert each person's stays at a center to disjoint ``[start, stop)`` ranges of census indices."""

    def count_censuses_through(timestamp: Column) -> Column:
        return calendar_months_between(F.lit(first_census), timestamp) + 1

    def count_censuses_before(timestamp_col: str) -> Column:
        return count_censuses_through(
            F.col(timestamp_col) - F.lit(timedelta(microseconds=1))
        )

    group_keys = ["center_id", "role", "person_id"]
    is_nonempty = F.col("start") < F.col("stop")
    ranges = filter_not_null(stays, "center_id", "person_id").select(
        *group_keys,
        F.greatest(count_censuses_before("date_approved"), F.lit(0)).alias("start"),
        F.least(
            count_censuses_before("date_left"), count_censuses_through(F.lit(end_date))
        ).alias("stop"),
    )
    longest_ranges = (
        ranges.filter(is_nonempty)
        .groupBy(*group_keys, "start")
        .agg(F.max("stop").alias("stop"))
    )
    prior_window = (
        Window.partitionBy(*group_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return longest_ranges.withColumn(
        "start", F.greatest("start", F.max("stop").over(prior_window))
    ).filter(is_nonempty)
