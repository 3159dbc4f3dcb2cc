"""Propensity models for early enrollment churn and book draft purchases.

Both models train on an earlier period and return predictions for a later one with the true labels,
so every run can be evaluated on held-out data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import days_between
from rollcall.functions.labels import CENTER_COUNTRY
from rollcall.models.classifier import MAX_ITERATIONS, predict_probability
from rollcall.plans.centers import center_profiles
from rollcall.settings import DEFAULTS, Settings
from rollcall.shop.records import drafts_with_outcome
from rollcall.sources.schemas import DRAFT_COUNTS, DRAFT_FILTERS
from rollcall.sources.tables import Source, Tables

EARLY_DAYS = 90

# Sentinel value that the service stores for a missing birth date.
UNKNOWN_BIRTHDAY = date(1970, 1, 1)


def early_leave_model(
    spark: SparkSession,
    source: Source,
    learn_before: date = date(2023, 5, 1),
    predict_from: date = date(2023, 8, 1),
    predict_before: date = date(2023, 11, 1),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability, as of approval, that an enrollment ends within 90 days.

    Leave 90 days between the training and prediction periods so all training labels are known at prediction time.
    To avoid leakage, columns that change after approval, such as last login or center status, are excluded.
    """
    tables = Tables(spark, source)
    children = tables.children.select(
        F.col("id").alias("child_id"), "date_birth", "user_id"
    )
    left_early = F.coalesce(
        days_between("date_approved", "date_left") <= EARLY_DAYS, F.lit(False)
    )
    enrollments = (
        tables.enrollments.withColumnRenamed("id", "enrollment_id")
        .join(children, "child_id", "left")
        .join(tables.users.withColumnRenamed("id", "user_id"), "user_id", "left")
        .join(center_profiles(tables), "center_id", "left")
        .withColumn("left_early", left_early)
    )
    birth_date = F.nullif("date_birth", F.lit(UNKNOWN_BIRTHDAY))
    categorical_cols = (
        "type",
        "subscription",
        "third_party_consent",
        "kind",
        "type__name",
        CENTER_COUNTRY,
    )
    approval_date = F.col("date_approved")
    return predict_probability(
        enrollments,
        "enrollment_id",
        "left_early",
        learn_from=approval_date < F.lit(learn_before),
        predict_for=(approval_date >= F.lit(predict_from))
        & (approval_date < F.lit(predict_before)),
        categories={
            "year_of_life": F.width_bucket(
                days_between(birth_date, approval_date) / 365.25, F.lit(0), F.lit(7), 7
            ),
            **{name: F.col(name) for name in categorical_cols},
        },
        max_iterations=max_iterations,
    )


def workspace_purchase_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    learn_before: date = date(2023, 10, 1),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict a draft's purchase probability from its contents, exclusion settings and platform."""
    categorical_cols = ("device_os", *DRAFT_FILTERS)
    drafts = drafts_with_outcome(
        Tables(spark, source), settings, "created_at", *categorical_cols, *DRAFT_COUNTS
    )
    in_training_period = F.col("created_at") < F.lit(learn_before)
    return predict_probability(
        drafts,
        "workspace_id",
        "bought",
        learn_from=in_training_period,
        predict_for=~in_training_period,
        categories={name: F.lower(name) for name in categorical_cols},
        amounts={name: F.log1p(name) for name in DRAFT_COUNTS},
        max_iterations=max_iterations,
    )
