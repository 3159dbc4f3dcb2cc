"""Per-center reports for account managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.rules import is_current, is_recent
from rollcall.operators.columns import union_tagged
from rollcall.operators.counting import filter_not_null
from rollcall.operators.picks import with_rank
from rollcall.plans.activity import posts
from rollcall.runtime import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def center_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each center's admins, current teachers and children, and last month's posts; rank by posts within kind."""
    tables = Tables(spark, source)
    tables.open(
        "centers_center",
        "centers_admin",
        "employments_employment",
        "enrollments_enrollment",
        "activity_log",
    )
    is_last_month = is_recent("log_date", settings) & (
        F.col("log_date") < F.lit(settings.month_start)
    )
    ids_by_measure = {
        "admins": tables.admins.select("center_id", "user_id"),
        "teachers": tables.employments.filter(is_current()).select(
            "center_id", "user_id"
        ),
        "children": tables.enrollments.filter(is_current()).select(
            "center_id", "child_id"
        ),
        "posts": posts(tables.log, settings)
        .filter(is_last_month)
        .select("center_id", "event_id"),
    }
    # Union the inputs so the four distinct counts share their shuffles and need only one join.
    tagged_ids = union_tagged(
        {name: ids.toDF("center_id", "id") for name, ids in ids_by_measure.items()},
        "measure",
    )
    counts = (
        filter_not_null(tagged_ids, "id")
        .distinct()
        .groupBy("center_id")
        .agg(
            *(
                F.count_if(F.col("measure") == name).alias(name)
                for name in ids_by_measure
            )
        )
    )
    centers = tables.centers.select(F.col("id").alias("center_id"), "kind")
    scorecards = materialize(
        centers.join(counts, "center_id", "left").fillna(0, list(ids_by_measure))
    )
    return with_rank(scorecards, "kind", "posts", "rank_in_kind").select(
        "center_id",
        "kind",
        "admins",
        "teachers",
        "children",
        F.try_divide("children", "teachers").alias("children_per_teacher"),
        "posts",
        "rank_in_kind",
    )


def dormant_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List centers that predate last month and have not posted since it began, with their latest admin login."""
    tables = Tables(spark, source)
    cutoff = F.lit(settings.cutoff)
    last_posts = (
        posts(tables.log, settings)
        .filter(F.col("log_date") <= F.lit(settings.run_date))
        .groupBy("center_id")
        .agg(F.max("log_date").alias("last_post_date"))
    )
    admin_stats = (
        tables.admins.select("center_id", "user_id")
        .distinct()
        .join(tables.users.withColumnRenamed("id", "user_id"), "user_id")
        .groupBy("center_id")
        .agg(
            F.count("*").alias("admins"), F.max("last_login").alias("last_admin_login")
        )
    )
    return (
        tables.centers.filter(F.col("created") < cutoff)
        .select(F.col("id").alias("center_id"), "kind", "status")
        .join(last_posts, "center_id", "left")
        .filter(F.col("last_post_date").isNull() | (F.col("last_post_date") < cutoff))
        .join(admin_stats, "center_id", "left")
        .fillna(0, ["admins"])
    )
