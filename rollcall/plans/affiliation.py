"""Link users to centers and resolve the primary center that each user is reported under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.columns import union_all
from rollcall.operators.counting import filter_not_null
from rollcall.operators.picks import first_per_key
from rollcall.plans.centers import center_labels, center_profiles
from rollcall.plans.extracts import filter_reportable_users
from rollcall.settings import Settings
from rollcall.sources.tables import Source, Tables

# The roles that link a user to a center, highest precedence first.
ROLES = ("admin", "teacher", "parent")

LINK_TABLES = (
    "centers_admin",
    "employments_employment",
    "enrollments_enrollment",
    "families_child",
)


def with_parent_user_id(enrollments: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``user_id`` of each enrolled child's parent. Rows with no matching child are dropped."""
    return enrollments.join(
        tables.children.select(F.col("id").alias("child_id"), "user_id"), "child_id"
    )


def center_links(tables: Tables) -> DataFrame:
    """Return all user-to-center links, including unapproved, ended and orphaned ones.

    ``precedence`` sorts a user's links: admin links (oldest first), then employments (newest
    first), then enrollments (by child, then oldest first).
    """

    def build_links(
        df: DataFrame, role: str, child_order: Column, link_order: Column
    ) -> DataFrame:
        precedence = F.struct(
            F.lit(ROLES.index(role)).alias("role"),
            child_order.alias("child"),
            link_order.alias("link"),
        )
        return filter_not_null(df, "user_id").select(
            "user_id",
            "center_id",
            F.lit(role).alias("role"),
            precedence.alias("precedence"),
        )

    tables.open(*LINK_TABLES)
    child_placeholder = F.lit(0).cast("long")
    return union_all(
        build_links(tables.admins, "admin", child_placeholder, F.col("id")),
        # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
        build_links(
            tables.employments, "teacher", child_placeholder, F.bitwise_not("id")
        ),
        build_links(
            with_parent_user_id(tables.enrollments, tables),
            "parent",
            F.col("child_id"),
            F.col("id"),
        ),
    )


def assign_primary_center(
    tables: Tables, centers: DataFrame, *link_cols: str
) -> DataFrame:
    """Return each linked user with the ``centers`` row and ``link_cols`` of their highest-precedence link.

    Links are joined to centers first, so a link to a deleted center is never selected. Pass only
    the columns you need, since they are shuffled with the links.
    """
    candidates = center_links(tables).join(centers, "center_id")
    return first_per_key(
        candidates,
        ["user_id"],
        ["precedence.*"],
        ["user_id", *link_cols, *centers.columns],
    )


def labelled_users(tables: Tables, settings: Settings) -> DataFrame:
    """Return reportable users with their center's label as ``kind``. Users with no center get the abroad label."""
    tables.open("users_user", "centers_center", *LINK_TABLES)
    affiliations = assign_primary_center(tables, center_labels(tables, settings))
    label = F.when(F.col("center_id").isNull(), settings.abroad_label).otherwise(
        F.col("kind")
    )
    return (
        filter_reportable_users(tables.users)
        .join(affiliations, "user_id", "left")
        .withColumn("kind", label)
    )


def reported_users(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``labelled_users`` for the user report.

    Employments without a ``teacher_id`` and children without a ``parent_id`` are ignored.
    """
    tables.open("users_user", "centers_center", *LINK_TABLES)
    filtered_tables = {
        "employments_employment": filter_not_null(tables.employments, "teacher_id"),
        "families_child": filter_not_null(tables.children, "parent_id"),
    }
    return labelled_users(tables.replacing(**filtered_tables), settings)


def user_affiliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each linked user's primary center, preferring admin links, then employments, then enrollments.

    Links count even if unapproved or ended, and even if the user account no longer exists.
    """
    tables = Tables(spark, source)
    return assign_primary_center(tables, center_profiles(tables))
