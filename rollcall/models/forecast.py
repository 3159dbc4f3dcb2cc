"""Forecast each center's post count for the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.money import total
from rollcall.plans.activity import posts
from rollcall.runtime import stage
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def center_post_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    decay: float = 0.8,
    churn_prior: float = 0.02,
) -> DataFrame:
    """Forecast each center's posts for the seven days from the run date, alongside prior-week and actual counts.

    A center's weekly rate is its post count divided by the weeks since its first post. Weeks are
    exponentially weighted by ``decay``, and a week with low overall traffic, such as a holiday
    week, counts as a partial week. The rate is then discounted by the probability that an inactive
    center has churned, starting from ``churn_prior``. The forecast is the median of a Poisson
    distribution with that mean, since the median minimizes absolute error.

    Only posts from before the run date are used for the forecast.
    """
    weeks_ago = F.floor((F.datediff(F.lit(settings.run_date), "log_date") - 1) / 7)
    weekly_counts = stage(
        posts(Tables(spark, source).log, settings)
        .filter(F.col("log_date") < F.date_add(F.lit(settings.run_date), 7))
        .groupBy("center_id", weeks_ago.alias("week"))
        .agg(F.count_distinct("event_id").alias("posts"))
    )
    week, post_count = F.col("week"), F.col("posts")
    is_historical = week >= 0
    center_stats = weekly_counts.groupBy("center_id").agg(
        total(F.when(week == 0, post_count)).alias("previous_posts"),
        total(F.when(~is_historical, post_count)).alias("actual_posts"),
        F.sum(F.when(is_historical, post_count * F.pow(decay, week))).alias(
            "weighted_posts"
        ),
        F.max(F.when(is_historical, week)).alias("first_week"),
        F.min(F.when(is_historical, week)).alias("last_week"),
    )
    calendar = _traffic_weighted_elapsed_weeks(
        weekly_counts.filter(is_historical), decay
    )
    weeks_since_first_post = calendar.select(week.alias("first_week"), "weighted_weeks")
    weeks_since_last_post = calendar.select(week.alias("last_week"), "later_weeks")

    rate = F.zeroifnull(F.try_divide("weighted_posts", "weighted_weeks"))
    active_probability = 1 / (1 + churn_prior * F.expm1(rate * F.col("later_weeks")))
    median = F.floor(rate * active_probability + 1 / 3).cast("double")
    return (
        center_stats.join(weeks_since_first_post, "first_week")
        .join(weeks_since_last_post, "last_week")
        .select("center_id", "previous_posts", "actual_posts", median.alias("forecast"))
    )


def _traffic_weighted_elapsed_weeks(
    weekly_counts: DataFrame, decay: float
) -> DataFrame:
    """Compute the time from each past week to the run date, measured in weeks of median traffic.

    There is one row per calendar week, so the unpartitioned windows and the broadcast stay small.
    """
    weekly_totals = weekly_counts.groupBy("week").agg(F.sum("posts").alias("posts"))
    normalized = weekly_totals.withColumn(
        "length", F.col("posts") / F.median("posts").over(Window.partitionBy())
    )
    cumulative_window = Window.orderBy("week")
    return F.broadcast(
        normalized.select(
            "week",
            F.sum(F.col("length") * F.pow(decay, "week"))
            .over(cumulative_window)
            .alias("weighted_weeks"),
            (F.sum("length").over(cumulative_window) - F.col("length")).alias(
                "later_weeks"
            ),
        )
    )
