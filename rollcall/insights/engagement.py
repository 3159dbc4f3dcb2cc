"""Engagement metrics over the full log history. The monthly report covers only a single day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import (
    is_working_day,
    month_start,
    week_start,
    working_day_number,
)
from rollcall.functions.rules import is_post
from rollcall.operators.counting import count_by, filter_not_null
from rollcall.operators.picks import top_n_per_group
from rollcall.plans.activity import post_count_ordering, posts
from rollcall.plans.centers import labelled_centers
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables

# Center kinds that get their own column in the active-center history.
HISTORY_KINDS = ("daycare", "kinder", "academy")


def active_center_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    kinds: Sequence[str] = HISTORY_KINDS,
) -> DataFrame:
    """Compute the active-center report for every day in the log, using a fixed schema."""
    tables = Tables(spark, source)
    post_counts = count_by(
        posts(tables.log, settings), ["log_date", "center_id"], "doc_count"
    )
    if settings.active_center_limit is not None:
        post_counts = top_n_per_group(
            post_counts,
            ["log_date"],
            post_count_ordering(),
            settings.active_center_limit,
        )
    active_centers = post_counts.join(
        labelled_centers(tables, settings), "center_id"
    ).select("log_date", "kind")

    kind = F.col("kind")
    # Add null-kind rows for every log date so that days without posts still appear in the output.
    all_days = active_centers.unionByName(
        tables.log.select("log_date"), allowMissingColumns=True
    )
    return all_days.groupBy("log_date").agg(
        *(F.count_if(kind == name).alias(name) for name in kinds),
        F.count_if(~kind.isin(*kinds, settings.abroad_label)).alias("other_kinds"),
        F.count_if(kind == settings.abroad_label).alias(settings.abroad_label),
    )


def monthly_active_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count centers with at least one post by month and kind, with their share of all centers of that kind."""
    tables = Tables(spark, source)
    centers = labelled_centers(tables, settings)
    by_center_month = posts(tables.log, settings).groupBy(
        "center_id", month_start("log_date").alias("log_month")
    )
    active_counts = (
        by_center_month.agg(F.count_distinct("event_id").alias("posts"))
        .join(centers, "center_id")
        .groupBy("log_month", "kind")
        .agg(F.count("*").alias("active_centers"), F.sum("posts").alias("posts"))
    )
    share = F.col("active_centers") / F.col("registered")
    return active_counts.join(count_by(centers, ["kind"], "registered"), "kind").select(
        "log_month", "kind", "active_centers", "posts", share.alias("active_share")
    )


def active_center_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count weekly active centers (new, retained and reactivated) and churned centers."""
    # Keep non-post events with a null center so that a single scan also finds the weeks without posts.
    center_id = F.when(is_post(settings), F.col("center")).alias("center_id")
    weeks = (
        Tables(spark, source)
        .log.select(week_start("log_date").alias("week"), center_id)
        .distinct()
    )

    window = Window.partitionBy("center_id").orderBy("week")
    activity = weeks.withColumns(
        {"before": F.lag("week").over(window), "after": F.lead("week").over(window)}
    )
    next_week = F.date_add("week", 7)
    status = (
        F.when(F.col("center_id").isNull(), "no_post")
        .when(F.col("before").isNull(), "first_seen")
        .when(F.col("before") == F.date_sub("week", 7), "retained")
        .otherwise("returned")
    )
    churn_status = F.when(
        F.col("center_id").isNotNull() & ~F.col("after").eqNullSafe(next_week), "lost"
    )
    changes = activity.select(
        F.stack(F.lit(2), "week", status, next_week, churn_status).alias(
            "week_start", "change"
        )
    )

    change = F.col("change")
    active_statuses = ("first_seen", "retained", "returned")
    counts = changes.groupBy("week_start").agg(
        F.count_if(change.isin(*active_statuses)).alias("active"),
        *(
            F.count_if(change == name).alias(name)
            for name in (*active_statuses, "lost")
        ),
        F.bool_or(change != "lost").alias("logged"),
    )
    return counts.filter("logged").drop("logged")


def center_posting_streaks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each center's streaks of consecutive working days with a post, to measure posting consistency.

    Weekends neither extend nor break a streak. Ties for the longest streak go to the earliest.
    """
    working_day_posts = posts(Tables(spark, source).log, settings).filter(
        is_working_day("log_date")
    )
    posting_days = working_day_posts.select("center_id", "log_date").distinct()
    row_number = F.row_number().over(
        Window.partitionBy("center_id").orderBy("log_date")
    )
    streaks = (
        posting_days.withColumn("streak", working_day_number("log_date") - row_number)
        .groupBy("center_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("log_date").alias("start"),
            F.max("log_date").alias("end"),
        )
    )
    longest_first = F.struct(-F.col("days"), "start")
    return streaks.groupBy("center_id").agg(
        F.sum("days").alias("posting_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("start", longest_first).alias("longest_start"),
        F.min_by("end", longest_first).alias("longest_end"),
    )


def rolling_active_users(
    spark: SparkSession, source: Source, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts by day and user type.

    Each user-day counts from its date until the period expires or the user is next active. It
    contributes +1 on its start date and -1 on its expiry date, and a running sum gives the user count.
    This needs only a few rows per user-day, regardless of period length.
    """
    tables = Tables(spark, source)
    user_types = filter_not_null(tables.users, "type").select(
        F.col("id").alias("user_id"), "type"
    )
    next_active_date = F.lead("log_date").over(
        Window.partitionBy("user_id").orderBy("log_date")
    )
    user_days = (
        tables.log.select("user_id", "log_date").distinct().join(user_types, "user_id")
    )

    # Key 0 maps to the activity date, and each period maps to its expiry date.
    dates = {0: F.col("log_date")} | {
        n: F.least(F.date_add("log_date", n), "seen_again") for n in periods
    }
    boundaries = F.array(
        *(
            F.struct(F.lit(n).alias("period"), day.alias("log_date"))
            for n, day in dates.items()
        )
    )
    daily_counts = (
        user_days.withColumn("seen_again", next_active_date)
        .select("type", F.inline(boundaries))
        .groupBy("log_date", "type")
        .agg(
            F.count_if(F.col("period") == 0).alias("seen"),
            *(F.count_if(F.col("period") == n).alias(f"expired_{n}") for n in periods),
        )
    )
    window = Window.partitionBy("type").orderBy("log_date")
    rolling_counts = {
        f"users_{n}d": F.sum(F.col("seen") - F.col(f"expired_{n}")).over(window)
        for n in periods
    }
    return (
        daily_counts.withColumns(rolling_counts)
        .filter(F.col("seen") > 0)
        .select("log_date", "type", *rolling_counts)
    )
