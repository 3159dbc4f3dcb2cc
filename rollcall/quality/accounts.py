"""Account checks: exclusions from the reports, role conflicts and unrevoked access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import CENTER_COUNTRY, is_home
from rollcall.operators.columns import union_tagged
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import salted_join
from rollcall.operators.temporal import as_of_join
from rollcall.plans.activity import posts
from rollcall.plans.affiliation import (
    LINK_TABLES,
    ROLES,
    assign_primary_center,
    with_parent_user_id,
)
from rollcall.plans.centers import center_profiles
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def user_count_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all accounts by their outcome in the user report (home, abroad or dropped) and its reason."""
    tables = Tables(spark, source)
    affiliations = assign_primary_center(
        tables, center_profiles(tables).select("center_id", "kind", CENTER_COUNTRY)
    )
    users = tables.users.withColumnRenamed("id", "user_id").join(
        affiliations, "user_id", "left"
    )
    abroad_label = settings.abroad_label
    outcome = (
        F.when(F.col("alpha2").isNull(), "dropped_no_country")
        .when(F.col("type").isNull(), "dropped_no_type")
        .when(F.col("center_id").isNull(), f"{abroad_label}_no_center")
        .when(F.col(CENTER_COUNTRY).isNull(), f"{abroad_label}_no_country")
        .when(~is_home(F.col(CENTER_COUNTRY), settings), f"{abroad_label}_abroad")
        .when(F.col("kind").isNull(), "dropped_no_kind")
        .otherwise("home")
    )
    counts = users.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("users"))
    # The unpartitioned window is safe: there are at most seven outcome rows.
    return counts.withColumn(
        "share", F.col("users") / F.sum("users").over(Window.partitionBy())
    )


def role_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with multiple roles or a role that differs from their type, and count their centers."""
    tables = Tables(spark, source)
    tables.open("users_user", *LINK_TABLES)
    child_centers = tables.enrollments.select("child_id", "center_id").distinct()
    links_by_role = {
        "admin": tables.admins,
        "teacher": tables.employments,
        "parent": with_parent_user_id(child_centers, tables),
    }
    role_exprs = [F.when(F.bool_or(F.col("role") == role), role) for role in ROLES]
    user_roles = (
        union_tagged(links_by_role, "role")
        .groupBy("user_id")
        .agg(
            F.concat_ws(",", *role_exprs).alias("roles"),
            F.count_distinct("center_id").alias("centers"),
        )
    )
    users = tables.users.select(F.col("id").alias("user_id"), "type").join(
        user_roles, "user_id"
    )
    return users.filter(
        F.col("roles").contains(",") | ~F.col("roles").eqNullSafe(F.col("type"))
    )


def posts_after_leaving(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ended employments where the teacher kept posting at the center, indicating unrevoked access.

    Each post is matched to the most recently approved employment as of its timestamp, so rehired
    teachers are not flagged. Admins of the center are also excluded.
    """
    tables = Tables(spark, source)
    join_keys = ["user_id", "center_id"]
    employments = filter_not_null(
        tables.employments, *join_keys, "date_approved"
    ).select(
        F.col("id").alias("employment_id"), *join_keys, "date_approved", "date_left"
    )
    leavers = (
        filter_not_null(employments, "date_left")
        .groupBy(*join_keys)
        .agg(F.min("date_left").alias("first_left"))
        .join(tables.admins.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    # Few posts are made after their author left, so filter first to keep the as-of join's sort small.
    user_posts = filter_not_null(posts(tables.log, settings), "user_id", "ts").select(
        *join_keys, "ts", "event_id"
    )
    candidate_posts = salted_join(user_posts.distinct(), leavers, join_keys).filter(
        F.col("ts") > F.col("first_left")
    )

    matched_posts = as_of_join(
        candidate_posts,
        employments,
        join_keys,
        "ts",
        ["date_approved", "employment_id"],
    )
    return (
        matched_posts.filter(F.col("date_left") < F.col("ts"))
        .groupBy("employment_id", *join_keys, "date_left")
        .agg(F.count("*").alias("posts"), F.max("ts").alias("last_post_ts"))
    )
