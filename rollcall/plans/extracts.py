"""The seven service extracts: source tables filtered and renamed for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import CENTER_COUNTRY
from rollcall.operators.counting import filter_not_null
from rollcall.operators.ordered import with_row_number
from rollcall.sources.tables import Source, Tables


def center_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per center, address and admin link, with the center's type and portal code.

    Centers without addresses or admins are kept, with nulls in those columns. Spark can split skewed
    partitions (centers with many admins) in an inner join but not on the right side of a left outer
    join, so centers without admins are unioned in separately.
    """
    tables = Tables(spark, source)
    centers = tables.centers.withColumnRenamed("id", "center_id")
    admin_links = tables.admins.select(
        "center_id", F.col("user_id").alias("admin__user_id")
    )
    centers_without_admins = centers.join(
        admin_links.select("center_id").distinct(), "center_id", "left_anti"
    )
    all_centers = centers.join(admin_links, "center_id").unionByName(
        centers_without_admins, allowMissingColumns=True
    )
    return all_centers.withColumn("address", F.explode_outer("addresses")).select(
        "center_id",
        "created",
        "name",
        "kind",
        F.col("type_name").alias("type__name"),
        "phone",
        F.col("portal_code").alias("portal_center__code"),
        F.col("address.alpha2").alias(CENTER_COUNTRY),
        F.col("address.state").alias("address__state"),
        F.col("address.city").alias("address__city"),
        "admin__user_id",
        "status",
    )


def users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user accounts included in the reports."""
    return filter_reportable_users(Tables(spark, source).users)


def filter_reportable_users(accounts: DataFrame) -> DataFrame:
    """Keep accounts with a non-null country and rename ``id`` to ``user_id``."""
    return filter_not_null(accounts, "alpha2").withColumnRenamed("id", "user_id")


def children(spark: SparkSession, source: Source) -> DataFrame:
    """Return children that have a parent record, with the parent's user id."""
    children_with_parent = filter_not_null(Tables(spark, source).children, "parent_id")
    return children_with_parent.select(
        F.col("id").alias("child_id"), "date_birth", "gender", "user_id"
    )


def employments(spark: SparkSession, source: Source) -> DataFrame:
    """Return employments that have a teacher record, with the teacher's user id."""
    return filter_not_null(Tables(spark, source).employments, "teacher_id")


def employments_newest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Return the employment extract with a ``position`` row number, assigned by descending id."""
    return with_row_number(employments(spark, source), [F.desc("id")], "position")


def enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return all enrollments of children at centers."""
    return Tables(spark, source).enrollments


def devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return all devices registered for push notifications. The ``os`` column holds the OS version."""
    return Tables(spark, source).devices


def admins(spark: SparkSession, source: Source) -> DataFrame:
    """Return all links between centers and their admin accounts."""
    return Tables(spark, source).admins
