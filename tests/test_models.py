"""Test the models for holdout accuracy, data leakage and recovery of synthetic patterns."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollcall.models.anomalies import center_activity_anomalies, detect_daily_anomalies
from rollcall.models.classifier import predict_probability
from rollcall.models.forecast import center_post_forecast
from rollcall.models.propensity import early_leave_model, workspace_purchase_model
from rollcall.models.segments import center_usage_segments
from rollcall.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    day,
    make_records,
    write_tables,
)

HELD_OUT_ENROLLMENTS_SQL = """
    SELECT id AS enrollment_id, coalesce(date_left::DATE <= date_approved::DATE + 90, false) AS left_early
    FROM enrollments_enrollment WHERE date_approved >= '2023-08-01' AND date_approved < '2023-11-01'
"""
HELD_OUT_DRAFTS_SQL = """
    SELECT workspace_id, EXISTS (
        SELECT 1 FROM order_item WHERE ws_id = workspace_id
        AND product_status IN ('상품 준비중', '배송 준비중', '배송중', '배송 완료', '부분 환불')
    ) AS bought
    FROM workspace
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY modified_at DESC) = 1 AND created_at >= '2023-10-01'
"""
WEEKLY_POSTS_SQL = """
    SELECT center AS center_id,
        count(DISTINCT event_id) FILTER (log_date BETWEEN '2024-01-08' AND '2024-01-14') AS previous_posts,
        count(DISTINCT event_id) FILTER (log_date BETWEEN '2024-01-15' AND '2024-01-21') AS actual_posts
    FROM activity_log WHERE action = 'create' AND menu IN ('report', 'album', 'notice') AND center IS NOT NULL
    GROUP BY center HAVING min(log_date) < '2024-01-15'
"""
MENU_SHARES_SQL = """
    SELECT center AS center_id, count(*) AS event_count, avg((menu = 'report')::INTEGER) AS report_share,
        avg((menu = 'album')::INTEGER) AS album_share, avg((menu = 'notice')::INTEGER) AS notice_share,
        avg((menu NOT IN ('report', 'album', 'notice'))::INTEGER) AS other_share
    FROM (SELECT DISTINCT * FROM activity_log WHERE center IS NOT NULL AND menu IS NOT NULL)
    GROUP BY center HAVING count(*) >= 30
"""


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", [early_leave_model, workspace_purchase_model])
def test_model_meets_auc_and_calibration_thresholds_on_holdout(spark, large, model):
    predictions = pd.DataFrame(
        model(spark, large).collect(), columns=["key", "outcome", "probability"]
    )
    assert area_under_roc(predictions.outcome, predictions.probability) >= 0.68
    assert predictions.probability.mean() == pytest.approx(
        predictions.outcome.mean(), abs=0.04
    )


@pytest.mark.parametrize(
    ("model", "held_out"),
    [
        (early_leave_model, HELD_OUT_ENROLLMENTS_SQL),
        (workspace_purchase_model, HELD_OUT_DRAFTS_SQL),
    ],
    ids=["enrollments", "drafts"],
)
def test_model_scores_every_holdout_row_despite_missing_features(
    spark, awkward, model, held_out
):
    predictions_df = model(spark, awkward)
    assert_matches_sql(predictions_df.drop("probability"), held_out, awkward)
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_classifier_learns_category_rates_and_scores_unseen_category_near_base_rate(
    spark,
):
    rng = random.Random(1)
    rates = {"risky": 0.8, "safe": 0.1, None: 0.3, "": 0.6}
    train_rows = [
        (n, kind, rng.random() < rates[kind])
        for n, kind in enumerate(list(rates) * 500)
    ]
    holdout_rows = [(-n, kind, False) for n, kind in enumerate([*rates, "unseen"], 1)]
    predictions_df = predict_probability(
        spark.createDataFrame(
            train_rows + holdout_rows, "id long, kind string, left boolean"
        ),
        "id",
        "left",
        learn_from=F.col("id") >= 0,
        predict_for=F.col("id") < 0,
        categories={"kind": F.col("kind")},
    )
    *seen_probs, unseen_prob = [
        row.probability for row in sorted(predictions_df.collect(), reverse=True)
    ]
    assert seen_probs == pytest.approx(list(rates.values()), abs=0.06)
    assert 0.3 < unseen_prob < 0.6


def test_early_leave_model_does_not_leak_future_labels(spark, small):
    tables = Tables(spark, small)
    masked_date_left = F.when(
        F.col("date_approved") < F.lit(day("2023-05-01")), F.col("date_left")
    )
    masked_tables = {
        **tables,
        "enrollments_enrollment": tables.enrollments.withColumn(
            "date_left", masked_date_left
        ),
    }
    expected, actual = (
        dict(early_leave_model(spark, source).drop("left_early").collect())
        for source in (tables, masked_tables)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_model_without_training_data_predicts_even_odds(spark, tmp_path):
    source = write_tables(
        tmp_path,
        enrollments_enrollment=make_records("id date_approved", (1, "2023-09-01")),
    )
    assert early_leave_model(spark, source).collect() == [(1, False, 0.5)]


def test_segments_explain_most_of_the_variance(spark, large):
    rows = np.array(center_usage_segments(spark, large).collect())
    shares, segments = rows[:, 2:6], rows[:, 6]

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == {0, 1, 2, 3}
    assert sum(
        sum_of_squares(shares[segments == segment]) for segment in range(4)
    ) <= 0.15 * sum_of_squares(shares)


def test_segment_shares_use_deduplicated_events(spark, awkward):
    assert_matches_sql(
        center_usage_segments(spark, awkward).drop("segment"), MENU_SHARES_SQL, awkward
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    events = make_records(
        "event_id center menu", (1, 1, "album"), (2, 2, "album"), (3, 3, "chat")
    )
    segments_df = center_usage_segments(
        spark, write_tables(tmp_path, activity_log=events), min_events=1
    )
    assert dict(segments_df.select("center_id", "segment").collect()) == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_forecast_outperforms_previous_week_baseline(spark, large):
    rows = center_post_forecast(spark, large).collect()
    forecast_error = sum(abs(row.forecast - row.actual_posts) for row in rows)
    assert forecast_error <= 0.95 * sum(
        abs(row.previous_posts - row.actual_posts) for row in rows
    )


def test_forecast_covers_centers_with_prior_posts_and_ignores_future_rows(
    spark, awkward
):
    forecast_df = center_post_forecast(spark, awkward)
    assert_matches_sql(forecast_df.drop("forecast"), WEEKLY_POSTS_SQL, awkward)
    assert all(0 <= row.forecast < np.inf for row in forecast_df.collect())

    history_tables = {
        "activity_log": Tables(spark, awkward).log.where("log_date < '2024-01-15'")
    }
    assert to_multiset(
        center_post_forecast(spark, history_tables).drop("actual_posts")
    ) == to_multiset(forecast_df.drop("actual_posts"))


def test_forecast_adjusts_for_holiday_and_handles_new_and_churned_centers(
    spark, tmp_path
):
    # Weekly post counts, most recent first. Last week was a holiday with half the usual traffic.
    weekly_counts = {
        1: [50, 100, 100, 100, 100, 100],
        2: [5, 10, 10, 0, 0, 0],
        3: [0, 0, 0, 10, 10, 10],
        None: [9] * 6,
    }
    posts = [
        (center_id, day("2024-01-10") - timedelta(weeks=weeks_ago), "album", "create")
        for center_id, counts in weekly_counts.items()
        for weeks_ago, count in enumerate(counts)
        for _ in range(count)
    ]
    events = make_records(
        "event_id center log_date menu action",
        *((n, *row) for n, row in enumerate(posts)),
    )
    forecast_df = center_post_forecast(
        spark, write_tables(tmp_path, activity_log=events + events[:20])
    )
    assert dict(forecast_df.select("center_id", "forecast").collect()) == {
        1: 100,
        2: 10,
        3: 0,
    }


INJECTED_ANOMALIES = [
    (1, 30, "flood"),
    (2, 31, "slump"),
    (3, 28, "outage"),
    (4, 35, "exit"),
]
START_DATE = day("2023-11-06")


def make_daily_counts_with_anomalies(center_ids):
    rng = random.Random(1)

    def generate_count(center_id, offset):
        baseline = rng.randint(54, 66) // (5 if offset % 7 > 4 or offset == 21 else 1)
        injected_counts = {
            (1, 30): 300,
            (2, 31): 5,
            (3, 28): 0,
            (3, 29): 0,
            (99, 30): 300,
        }
        return (
            0
            if center_id == 4 and offset >= 35
            else injected_counts.get((center_id, offset), baseline)
        )

    return [
        (center_id, START_DATE + timedelta(n), generate_count(center_id, n))
        for center_id in center_ids
        for n in range(42)
    ]


def collect_anomalies(anomalies_df):
    return sorted(
        (row.center_id, (row.log_date - START_DATE).days, row.anomaly)
        for row in anomalies_df.collect()
    )


def test_flags_injected_anomalies_once_and_ignores_global_dips(spark, tmp_path):
    daily_counts = make_daily_counts_with_anomalies((*range(1, 21), 99, None))
    log_rows = [
        (center_id, log_date)
        for center_id, log_date, count in daily_counts
        for _ in range(count)
    ]
    events = make_records(
        "event_id center log_date", *((n, *row) for n, row in enumerate(log_rows))
    )
    duplicates = [
        next(
            row
            for row in events
            if row["center"] == 5 and row["log_date"] > day("2023-12-10")
        )
    ] * 500
    source = write_tables(
        tmp_path,
        activity_log=events + duplicates,
        centers_center=[{"id": n} for n in range(1, 21)],
    )

    assert (
        collect_anomalies(center_activity_anomalies(spark, source))
        == INJECTED_ANOMALIES
    )


@pytest.mark.parametrize("volume", [10, 100])
def test_anomaly_detection_is_scale_invariant(spark, volume):
    daily_counts = [
        (*key, count * volume)
        for *key, count in make_daily_counts_with_anomalies((*range(1, 21), 99))
        if count
    ]
    daily_df = spark.createDataFrame(
        daily_counts, "center_id long, log_date date, events long"
    )
    assert collect_anomalies(detect_daily_anomalies(daily_df, threshold=4.0)) == [
        *INJECTED_ANOMALIES,
        (99, 30, "flood"),
    ]


def test_segmentation_separates_four_similar_usage_profiles(spark, tmp_path):
    log_rows = [
        (center_id, "chat" if n <= center_id % 4 else "album")
        for center_id in range(8)
        for n in range(400 + center_id)
    ]
    events = make_records(
        "event_id center menu", *((n, *row) for n, row in enumerate(log_rows))
    )
    segments_df = center_usage_segments(
        spark, write_tables(tmp_path, activity_log=events)
    )
    segments = [row.segment for row in sorted(segments_df.collect())]
    assert segments[:4] == segments[4:] and set(segments) == {0, 1, 2, 3}


def test_classifier_fits_high_cardinality_feature(spark):
    df = spark.range(15_000).withColumn("left", F.col("id") % 2 == 0)
    is_holdout = F.col("id") >= 10_000
    options = {
        "learn_from": ~is_holdout,
        "predict_for": is_holdout,
        "categories": {"kind": F.col("id") % 5000},
    }
    predictions = predict_probability(df, "id", "left", **options).collect()
    assert all(abs(row.probability - row.left) < 0.2 for row in predictions)
    with pytest.warns(UserWarning, match="not converged"):
        predict_probability(df, "id", "left", **options, max_iterations=1)
