"""Sign-ups over time and by country. The monthly report gives only all-time totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start
from rollcall.functions.rules import is_recent, is_unapproved
from rollcall.operators.columns import union_tagged
from rollcall.operators.counting import count_by, filter_not_null
from rollcall.plans.affiliation import labelled_users, with_parent_user_id
from rollcall.plans.centers import center_labels
from rollcall.plans.leavers import home_members
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def monthly_new_users(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count monthly sign-ups by user type and center kind, with a running total for each group."""
    users = labelled_users(Tables(spark, source), settings).withColumn(
        "join_month", month_start("date_joined")
    )
    counts = count_by(users, ["join_month", "type", "kind"], "user_count")
    window = Window.partitionBy("type", "kind").orderBy("join_month")
    return counts.withColumn("running_total", F.sum("user_count").over(window))


def monthly_new_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new centers by month and kind, with the month-over-month change and a running total."""
    centers = center_labels(Tables(spark, source), settings, "created")
    centers_with_month = centers.withColumn("created_month", month_start("created"))
    counts = count_by(centers_with_month, ["created_month", "kind"], "center_count")
    window = Window.partitionBy("kind").orderBy("created_month")
    is_consecutive_month = F.lag("created_month").over(window) == F.add_months(
        "created_month", -1
    )
    previous_month_count = F.when(
        is_consecutive_month, F.lag("center_count").over(window)
    ).otherwise(0)
    return counts.select(
        "*",
        (F.col("center_count") - previous_month_count).alias("month_change"),
        F.sum("center_count").over(window).alias("running_total"),
    )


def user_country_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users, recent logins and marketing consents by user country and type, with all subtotals.

    ``grain`` identifies each row's aggregation level, and rolled-up dimensions are set to ``all``.
    """
    measures = {
        "users": F.count("*"),
        "logged_in": F.count_if(is_recent("last_login", settings)),
        "subscribed": F.count_if("subscription"),
        "consenting": F.count_if("third_party_consent"),
    }
    users = filter_not_null(Tables(spark, source).users, "alpha2", "type")
    # Pre-aggregate to the finest grain, because the cube expands each input row into four.
    counts = users.groupBy("alpha2", "type").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    grain = F.get(
        F.lit(["country_type", "country", "type", "total"]), F.grouping_id().cast("int")
    )
    cube = counts.cube("alpha2", "type").agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in measures)
    )
    return cube.fillna("all", ["alpha2", "type"]).select(
        "grain", "alpha2", "type", *measures
    )


def early_leaver_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each sign-up month, count home-country teachers and parents who left by the end of the next month.

    A teacher leaves when an employment ends, and a parent when a child's enrollment ends.
    """
    tables = Tables(spark, source)
    has_ended = is_unapproved() & F.col("date_left").isNotNull()
    ended_stays = {
        "teacher": tables.employments.filter(has_ended),
        "parent": with_parent_user_id(tables.enrollments.filter(has_ended), tables),
    }
    # A departure counts as early if the user joined in the same month or the previous one.
    departure_month = month_start("date_left")
    cohort_month = F.explode(
        F.array(departure_month, F.add_months(departure_month, -1))
    ).alias("join_month")
    departures = union_tagged(ended_stays, "type").select(
        "user_id", "type", cohort_month
    )
    leavers = departures.distinct().withColumn("left", F.lit(True))

    joiners = filter_not_null(home_members(tables, settings), "date_joined")
    return (
        joiners.withColumn("join_month", month_start("date_joined"))
        .join(leavers, ["user_id", "type", "join_month"], "left")
        .groupBy("join_month", "type")
        .agg(F.count("*").alias("joiners"), F.count("left").alias("leavers"))
        .withColumn("leave_rate", F.col("leavers") / F.col("joiners"))
    )
