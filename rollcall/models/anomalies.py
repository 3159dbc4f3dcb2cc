"""Detect anomalies in each center's daily activity relative to its own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.counting import filter_not_null
from rollcall.plans.centers import center_profiles
from rollcall.runtime import stage
from rollcall.sources.tables import Source, Tables

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14

# Centers are hashed into this many panels; the daily traffic index is the median across panels.
_NUM_PANELS = 15


def center_activity_anomalies(
    spark: SparkSession, source: Source, threshold: float = 4.0
) -> DataFrame:
    """Return the days when a center's event count is at least ``threshold`` standard deviations from its baseline.

    The baseline is the center's share of overall traffic in the previous four weeks, so service-wide
    dips on weekends and holidays are not flagged. ``anomaly`` is one of:

    - ``flood`` or ``slump``: a day with far more or far fewer events than ``expected``;
    - ``outage``: the day an inactive period became statistically significant, if activity later resumed;
    - ``exit``: the same for an inactive period that lasts to the end of the log.
    """
    tables = Tables(spark, source)
    daily_counts = stage(
        filter_not_null(tables.log, "center")
        .groupBy(F.col("center").alias("center_id"), "log_date")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    return (
        detect_daily_anomalies(daily_counts, threshold)
        .join(center_profiles(tables), "center_id")
        .select(
            "center_id",
            "kind",
            "status",
            "log_date",
            "anomaly",
            "events",
            "expected",
            "score",
        )
    )


def detect_daily_anomalies(daily_counts: DataFrame, threshold: float) -> DataFrame:
    """Detect anomalies in ``events`` per ``center_id`` and ``log_date``. Inactive days have no input row."""
    scored = _with_score(stage(_with_baseline(_fill_inactive_days(daily_counts))))
    score = F.col("score")
    anomaly_type = (
        F.when(score > 0, "flood")
        .when(F.col("events") > 0, "slump")
        .when(F.col("next_active").isNotNull(), "outage")
        .otherwise("exit")
    )
    is_first_alert = (
        F.row_number().over(Window.partitionBy("center_id", "spell").orderBy("day"))
        == 1
    )
    return (
        scored.filter(F.abs(score) >= threshold)
        .withColumn("first_alarm", is_first_alert)
        .filter("first_alarm")
        .select(
            "center_id",
            "log_date",
            anomaly_type.alias("anomaly"),
            "events",
            "expected",
            "score",
        )
    )


def _compute_traffic_index(daily_counts: DataFrame) -> DataFrame:
    """Compute a scale-invariant index of each day's traffic relative to a typical day.

    Each center's event count is normalized by its own mean and weighted by the square root of that mean.
    A spike or outage affects one panel, so it barely moves the median. Falls back to the mean across panels
    on days when most panels are inactive.
    """
    with_mean = daily_counts.withColumn(
        "level", F.avg("events").over(Window.partitionBy("center_id"))
    )
    panels = with_mean.groupBy(
        "log_date", F.pmod(F.xxhash64("center_id"), F.lit(_NUM_PANELS)).alias("panel")
    ).agg(F.sum(F.col("events") / F.sqrt("level")).alias("activity"))
    normalized = panels.withColumn(
        "pace", F.col("activity") / F.avg("activity").over(Window.partitionBy("panel"))
    )
    # The unpartitioned window sees only one row per calendar day and panel.
    with_panel_count = normalized.withColumn(
        "panels", F.size(F.collect_set("panel").over(Window.partitionBy()))
    )
    daily_stats = with_panel_count.groupBy("log_date", "panels").agg(
        F.sort_array(F.collect_list("pace"), asc=False).alias("paces"),
        F.sum("pace").alias("total"),
    )
    median = F.get("paces", F.shiftright("panels", 1))
    return daily_stats.select(
        "log_date",
        F.coalesce(median, F.col("total") / F.col("panels")).alias("traffic"),
    )


def _fill_inactive_days(daily_counts: DataFrame) -> DataFrame:
    """Zero-fill the logged days after each center's first event, and add ``traffic`` and ``spell``.

    ``spell`` identifies a period: either one active day or a run of consecutive inactive days.
    """
    # One row per calendar day, so the unpartitioned windows and the broadcast stay small.
    calendar = F.broadcast(
        _compute_traffic_index(daily_counts)
        .withColumn("day", F.row_number().over(Window.orderBy("log_date")))
        .withColumn("last_day", F.max("day").over(Window.partitionBy()))
    )
    active_days = daily_counts.join(calendar, "log_date").select(
        "center_id",
        "events",
        "last_day",
        F.col("day").alias("active_day"),
        F.lead("day")
        .over(Window.partitionBy("center_id").orderBy("day"))
        .alias("next_active"),
    )
    day_range = F.sequence(
        "active_day", F.coalesce(F.col("next_active") - 1, "last_day")
    )
    is_inactive = F.col("day") > F.col("active_day")
    return (
        active_days.withColumn("day", F.explode(day_range))
        .select(
            "center_id",
            "day",
            "next_active",
            F.when(is_inactive, 0).otherwise(F.col("events")).alias("events"),
            F.least("day", F.col("active_day") + 1).alias("spell"),
        )
        .join(calendar, "day")
    )


def _with_baseline(daily_counts: DataFrame) -> DataFrame:
    """Add a trailing baseline of events, traffic and dispersion, dropping days with too little history.

    Events are bursty (a post followed by its reads). Dispersion is their variance-to-mean ratio.
    """
    center_window = Window.partitionBy("center_id").orderBy("day")

    def rolling_sum(value: Column) -> Column:
        # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
        delta = value - F.lag(value, BASELINE_DAYS, 0).over(center_window)
        return F.sum(delta).over(
            center_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    history_days = F.least(F.row_number().over(center_window) - 1, F.lit(BASELINE_DAYS))
    events = rolling_sum(F.col("events"))
    traffic = rolling_sum(F.col("traffic"))
    sum_of_squares = rolling_sum(F.col("events") * F.col("events") / F.col("traffic"))
    dispersion = F.try_divide(
        F.try_divide(sum_of_squares * traffic, events) - events, history_days - 1
    )
    baseline = F.struct(
        events.alias("events"), traffic.alias("traffic"), dispersion.alias("dispersion")
    )
    with_baseline = daily_counts.withColumns(
        {"baseline": baseline, "known_days": history_days}
    )
    return with_baseline.filter(F.col("known_days") >= MIN_BASELINE_DAYS)


def _with_score(df: DataFrame) -> DataFrame:
    """Score each period (``spell``) cumulatively against the baseline at its start.

    The score is the signed square root of the likelihood-ratio statistic for the null hypothesis of
    equal rates. Unlike a plain z-score, it remains valid for small counts and a zero baseline.
    """
    # Low-volume centers have too few bursts to estimate dispersion, so use the median as a lower bound.
    median_dispersion = df.agg(F.percentile_approx("baseline.dispersion", 0.5)).first()[
        0
    ]
    dispersion = F.greatest("baseline.dispersion", F.lit(median_dispersion), F.lit(1.0))
    window = Window.partitionBy("center_id", "spell").orderBy("day")
    periods = df.withColumns(
        {
            "baseline": F.first("baseline").over(window),
            "span": F.sum("traffic").over(window),
        }
    )

    events, exposure = F.col("events"), F.col("span")
    baseline_events = F.col("baseline.events")
    baseline_exposure = F.col("baseline.traffic")
    pooled_rate = (events + baseline_events) / (exposure + baseline_exposure)

    def deviance_term(count: Column, traffic: Column) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (pooled_rate * traffic))
        ).otherwise(0)

    deviance = F.greatest(
        deviance_term(events, exposure)
        + deviance_term(baseline_events, baseline_exposure),
        F.lit(0.0),
    )
    baseline_rate = baseline_events / baseline_exposure
    return periods.withColumns(
        {
            "expected": baseline_rate * F.col("traffic"),
            "score": F.signum(events - baseline_rate * exposure)
            * F.sqrt(deviance / dispersion),
        }
    )
