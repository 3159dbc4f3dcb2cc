"""New members in the home country, and the subset who have already left a center."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import is_home
from rollcall.functions.rules import ended_recently, is_recent
from rollcall.operators.picks import first_per_key, last_per_key
from rollcall.plans.extracts import filter_reportable_users
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables

# User types tracked as joiners and leavers.
MEMBER_TYPES = ("teacher", "parent")


def home_members(tables: Tables, settings: Settings) -> DataFrame:
    """Return home-country teachers and parents, based on the user's country rather than the center's."""
    is_home_country = is_home(F.col("alpha2"), settings)
    return filter_reportable_users(tables.users).filter(
        is_home_country & F.col("type").isin(*MEMBER_TYPES)
    )


def new_joiners(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return home-country teachers and parents who joined since the start of last month."""
    return home_members(Tables(spark, source), settings).filter(
        is_recent("date_joined", settings)
    )


def left_teachers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest ended employment for each new teacher who has already left a center.

    Rehired teachers are still included.
    """
    tables = Tables(spark, source)
    tables.open("users_user", "employments_employment")
    latest_ended_employments = last_per_key(
        tables.employments.filter(ended_recently(settings)), ["user_id"], ["id"]
    )
    return _filter_to_new_joiners(latest_ended_employments, "teacher", tables, settings)


def left_parents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return new parents with a child who has left a center, keeping the lowest such child id per parent.

    One ended enrollment is enough, even if another is still active.
    """
    tables = Tables(spark, source)
    tables.open("users_user", "families_child", "enrollments_enrollment")
    departed_child_ids = (
        tables.enrollments.filter(ended_recently(settings))
        .select("child_id")
        .distinct()
    )
    children = tables.children.select(
        F.col("id").alias("child_id"), "date_birth", "gender", "user_id"
    )
    children_of_new_parents = _filter_to_new_joiners(
        children, "parent", tables, settings
    )
    return first_per_key(
        children_of_new_parents.join(departed_child_ids, "child_id"),
        ["user_id"],
        ["child_id"],
    )


def _filter_to_new_joiners(
    df: DataFrame, user_type: str, tables: Tables, settings: Settings
) -> DataFrame:
    joiners = new_joiners(tables.spark, tables, settings).filter(
        F.col("type") == user_type
    )
    return df.join(joiners, "user_id", "left_semi").select(*df.columns)
