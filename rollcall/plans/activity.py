"""Which centers and users count as active on a run date."""

from __future__ import annotations

import warnings
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import CENTER_COUNTRY, center_country
from rollcall.functions.rules import is_post, is_recent, was_approved
from rollcall.operators.columns import union_tagged
from rollcall.operators.counting import count_by, filter_not_null
from rollcall.operators.joins import filter_by_keys
from rollcall.operators.ordered import with_row_number
from rollcall.plans.affiliation import LINK_TABLES, ROLES, with_parent_user_id
from rollcall.plans.centers import center_labels
from rollcall.plans.extracts import filter_reportable_users
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def filter_log_by_date(log: DataFrame, log_date: date) -> DataFrame:
    """Return the events ingested on ``log_date``, regardless of event time."""
    return log.filter(F.col("log_date") == F.lit(log_date))


def posts(log: DataFrame, settings: Settings) -> DataFrame:
    """Return the log's post events, with ``center`` renamed to ``center_id``. Duplicates are kept."""
    return log.filter(is_post(settings)).withColumnRenamed("center", "center_id")


def post_count_ordering() -> list[Column]:
    return [F.desc("doc_count"), F.asc("center_id")]


def count_posts_by_center(tables: Tables, settings: Settings) -> DataFrame:
    """Count the run date's stored posts per center id as ``doc_count``, including deleted centers."""
    return count_by(
        posts(filter_log_by_date(tables.log, settings.run_date), settings),
        ["center_id"],
        "doc_count",
    )


def get_top_centers(tables: Tables, settings: Settings) -> DataFrame:
    """Return the top rows of ``count_posts_by_center``, up to the active center limit."""
    return _apply_center_limit(count_posts_by_center(tables, settings), settings)


def warn_if_centers_are_cut(tables: Tables, settings: Settings) -> None:
    """Say so if more centers posted on the run date than count as active."""
    limit = settings.active_center_limit
    if (
        limit is not None
        and (center_count := count_posts_by_center(tables, settings).count()) > limit
    ):
        _warn_truncated(settings.run_date, center_count, limit)


def warn_if_center_limit_exceeded(tables: Tables, settings: Settings) -> None:
    """Say so for each day in the log on which more centers posted than count as active."""
    if (limit := settings.active_center_limit) is None:
        return
    daily_post_counts = count_by(
        posts(tables.log, settings), ["log_date", "center_id"], "doc_count"
    )
    dates_over_limit = count_by(daily_post_counts, ["log_date"], "centers").filter(
        F.col("centers") > limit
    )
    for log_date, center_count in sorted(dates_over_limit.collect()):
        _warn_truncated(log_date, center_count, limit)


def _warn_truncated(log_date: date, center_count: int, limit: int) -> None:
    warnings.warn(
        f"{center_count} centers posted on {log_date}, but only the busiest {limit} count as active",
        stacklevel=3,
    )


def rank_centers(counts: DataFrame, settings: Settings) -> DataFrame:
    """Rank centers by post count in ``position``, up to the active center limit. Ties go to the lowest id."""
    top_centers = _apply_center_limit(counts, settings)
    if settings.active_center_limit is None:
        ranked = with_row_number(top_centers, post_count_ordering(), "position")
    else:
        # The limit bounds the number of rows this unpartitioned window has to sort.
        ranked = top_centers.withColumn(
            "position", F.row_number().over(Window.orderBy(*post_count_ordering()))
        )
    return ranked.select("center_id", "doc_count", F.col("position").cast("int"))


def _apply_center_limit(counts: DataFrame, settings: Settings) -> DataFrame:
    if settings.active_center_limit is None:
        return counts
    return counts.orderBy(*post_count_ordering()).limit(settings.active_center_limit)


def filter_active_centers(
    centers: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Keep the rows whose ``center_id`` is among the run date's top centers by post count."""
    return filter_by_keys(
        centers,
        get_top_centers(tables, settings),
        "center_id",
        settings.active_center_limit,
    )


def active_center_labels(tables: Tables, settings: Settings) -> DataFrame:
    """Return the active centers (top centers that still exist) with their labels."""
    tables.open("centers_center", "activity_log")
    return filter_active_centers(center_labels(tables, settings), tables, settings)


def qualifying_roles(
    tables: Tables, active_centers: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per user with a role that can qualify them as active, flagged as ``as_<role>``.

    Only admins require an active center. Teachers and parents require an approval at any time and
    at any center, even if they have since left.
    """
    approved_children = (
        tables.enrollments.filter(was_approved()).select("child_id").distinct()
    )
    users_by_role = {
        "admin": filter_by_keys(
            tables.admins, active_centers, "center_id", settings.active_center_limit
        ),
        "teacher": tables.employments.filter(was_approved()),
        "parent": with_parent_user_id(approved_children, tables),
    }
    flags = [F.bool_or(F.col("role") == role).alias(f"as_{role}") for role in ROLES]
    return (
        filter_not_null(union_tagged(users_by_role, "role"), "user_id")
        .groupBy("user_id")
        .agg(*flags)
    )


def recently_seen_users(tables: Tables, settings: Settings) -> DataFrame:
    """Return the reportable users who have logged in since the start of last month."""
    return filter_reportable_users(tables.users).filter(
        is_recent("last_login", settings)
    )


def active_users(
    tables: Tables, active_centers: DataFrame, settings: Settings
) -> DataFrame:
    """Return recently seen users with a qualifying role. ``type`` comes from the user record, not the role."""
    tables.open("users_user", *LINK_TABLES)
    recent_users = recently_seen_users(tables, settings).select("user_id", "type")
    return recent_users.join(
        qualifying_roles(tables, active_centers, settings), "user_id"
    )


def top_active_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the centers with the most posts in the run date's log. Ties go to the lowest id."""
    return rank_centers(
        count_posts_by_center(Tables(spark, source), settings), settings
    )


def active_center_details(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the master record and country of every center that is active on the run date."""
    tables = Tables(spark, source)
    records = tables.centers.withColumnRenamed("id", "center_id").withColumn(
        CENTER_COUNTRY, center_country()
    )
    return filter_active_centers(
        records.drop("type_name", "portal_code", "addresses"), tables, settings
    )


def active_user_roster(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users counted in the active-user report, with their qualifying roles."""
    tables = Tables(spark, source)
    return active_users(tables, active_center_labels(tables, settings), settings)
