"""Monthly reach of each center's posts among its enrolled families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import day_of, month_start
from rollcall.operators.columns import union_all
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import salted_join
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables

_FAMILY_MONTH_KEYS = ["center_id", "log_month", "user_id"]


def family_reach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of enrolled families and the share that read a post, per center and log month.

    A read counts only if the family was enrolled at the center that day. Days of the month are encoded as a
    bitmask, so enrollments and reads aggregate to one row per family and month without being joined.
    """
    tables = Tables(spark, source)
    tables.open("activity_log", "enrollments_enrollment", "families_child")
    is_read = (F.col("action") == "read") & F.col("menu").isin(*settings.post_menus)
    reads = tables.log.filter(is_read).select(
        F.col("center").alias("center_id"),
        month_start("log_date").alias("log_month"),
        "user_id",
        _day_bit(F.col("log_date")).alias("read"),
    )
    family_bitmasks = (
        union_all(_build_enrollment_bitmasks(tables), reads)
        .groupBy(*_FAMILY_MONTH_KEYS)
        .agg(F.bit_or("enrolled").alias("enrolled"), F.bit_or("read").alias("read"))
        .filter(F.col("enrolled").isNotNull())
    )
    reached_count = F.count_if(F.col("enrolled").bitwiseAND(F.col("read")) != 0)
    return family_bitmasks.groupBy("center_id", "log_month").agg(
        F.count("*").alias("families"),
        reached_count.alias("reached"),
        (reached_count / F.count("*")).alias("reach"),
    )


def _build_enrollment_bitmasks(tables: Tables) -> DataFrame:
    months = [
        row[0]
        for row in tables.log.select(month_start("log_date")).distinct().collect()
    ]
    children = filter_not_null(tables.children, "parent_id", "user_id").select(
        F.col("id").alias("child_id"), "user_id"
    )

    def overlap_start(month: Column) -> Column:
        return F.greatest(day_of("date_approved"), month)

    def overlap_end(month: Column) -> Column:
        return F.least(day_of("date_left"), F.last_day(month))

    stay_months = F.filter(
        F.lit(months).cast("array<date>"),
        lambda month: overlap_start(month) <= overlap_end(month),
    )
    stays = filter_not_null(
        tables.enrollments, "center_id", "date_approved"
    ).withColumn("log_month", F.explode(stay_months))
    day_mask = 2 * _day_bit(overlap_end(F.col("log_month"))) - _day_bit(
        overlap_start(F.col("log_month"))
    )
    monthly_enrollments = stays.select(
        "child_id", "center_id", "log_month", day_mask.alias("enrolled")
    )
    return salted_join(monthly_enrollments, children, ["child_id"]).select(
        *_FAMILY_MONTH_KEYS, "enrolled"
    )


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day))
