"""Checks for duplicate records that inflate the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import normalize_text
from rollcall.operators.counting import filter_not_null
from rollcall.operators.spelling import find_pairs_within_one_edit
from rollcall.operators.temporal import find_overlapping_intervals
from rollcall.sources.tables import Source, Tables


def duplicate_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of centers in the same city whose names have an edit distance of at most one.

    The comparison ignores spaces and ASCII letter case.
    """
    center_addresses = (
        Tables(spark, source)
        .centers.select(
            "id", normalize_text("name").alias("plain_name"), F.inline("addresses")
        )
        .filter(
            (F.col("plain_name") != "")
            & F.col("alpha2").isNotNull()
            & (F.col("city") != "")
        )
    )
    return find_pairs_within_one_edit(
        center_addresses.withColumn("place", F.struct("alpha2", "city")),
        "id",
        "plain_name",
        "place",
    )


def enrollment_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlapping pairs of approved enrollments for the same child. Adjacent intervals do not overlap."""
    enrollments = filter_not_null(
        Tables(spark, source).enrollments, "child_id", "date_approved"
    )
    intervals = enrollments.select(
        "id", "child_id", "center_id", "date_approved", "date_left"
    )
    is_same_center = F.col("earlier.center_id") == F.col("later.center_id")
    return find_overlapping_intervals(
        intervals, "child_id", "date_approved", "date_left"
    ).select(
        F.least("earlier.id", "later.id").alias("first_id"),
        F.greatest("earlier.id", "later.id").alias("second_id"),
        "earlier.child_id",
        F.col("later.date_approved").alias("overlap_start"),
        F.least("earlier.date_left", "later.date_left").alias("overlap_end"),
        F.coalesce(is_same_center, F.lit(False)).alias("same_center"),
    )
