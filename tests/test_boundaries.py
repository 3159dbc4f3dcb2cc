"""Test boundary cases of analytics, shop reports and quality checks against hand-computed results."""

from decimal import Decimal

import pyarrow.parquet as pq

from rollcall.insights.centers import dormant_centers
from rollcall.insights.engagement import center_posting_streaks
from rollcall.insights.reach import family_reach
from rollcall.insights.stays import enrollment_retention, teacher_moves
from rollcall.quality.accounts import posts_after_leaving
from rollcall.quality.duplicates import enrollment_overlaps
from rollcall.quality.values import category_spellings, late_posts, stay_contradictions
from rollcall.shop.ledger import shop_monthly_close
from rollcall.shop.orders import order_reconciliation, refund_reconciliation
from tests.support import at, to_multiset, day, posts, make_records, write_tables


def test_family_reach_counts_only_reads_on_enrolled_days(spark, tmp_path):
    reads = [
        ("2024-01-10", 1),
        ("2024-01-11", 2),
        ("2024-01-31", 3),
        ("2024-02-01", 1),
        ("2024-01-10", 4),
    ]
    input_dir = write_tables(
        tmp_path,
        families_child=make_records(
            "id parent_id user_id",
            (1, 1, 1),
            (2, 2, 2),
            (3, 3, 3),
            (4, None, 4),
            (5, 5, 5),
        ),
        enrollments_enrollment=make_records(
            "child_id center_id date_approved date_left",
            (1, 7, "2023-01-01", "2024-01-10 00:00"),
            (2, 7, "2023-01-01", "2024-01-10 23:59"),
            (3, 7, "2024-01-31 23:00", None),
            (4, 7, "2023-01-01", None),
            (5, 7, "2024-01-20", "2024-01-19"),
        ),
        activity_log=make_records(
            "log_date user_id center menu action",
            *((*read, 7, "album", "read") for read in reads),
        ),
    )
    assert to_multiset(family_reach(spark, input_dir)) == to_multiset(
        [(7, day("2024-01-01"), 3, 2, 2 / 3), (7, day("2024-02-01"), 1, 0, 0.0)]
    )


def test_monthly_close_books_payments_and_refunds_in_transaction_month(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        order_table=make_records(
            "order_id payment_date payment_method order_payment_amount",
            *[(1, "2023-12-31 23:59:59", "card", 1100)] * 2,
            (2, None, "card", 500),
        ),
        order_item=make_records("item_id order_id", (1, 1), (1, 1)),
        refund=make_records(
            "refund_id item_id status refund_date refund_payment_price",
            (1, 1, "completed", "2024-01-01", 100),
            (2, 9, "completed", "2024-01-02", None),
            (3, 1, "Completed", "2024-01-02", 7),
            (4, 1, "completed", None, 7),
        ),
    )
    assert sorted(
        shop_monthly_close(spark, input_dir, target=str(tmp_path)).collect()
    ) == [
        (day("2023-12-01"), "card", 1, 0, 1100, 0, 1000, 100),
        (
            day("2024-01-01"),
            "card",
            0,
            1,
            0,
            100,
            Decimal("-90.9091"),
            Decimal("-9.0909"),
        ),
        (day("2024-01-01"), "unknown", 0, 1, 0, 0, 0, 0),
    ]
    assert pq.read_table(tmp_path / "ledger").num_rows == 3
    assert pq.read_table(tmp_path / "undated_refunds")["refund_id"].to_pylist() == [4]


def test_teacher_moves_require_center_change_and_break_ties_by_id(spark, tmp_path):
    employments = make_records(
        "id user_id center_id date_approved date_left",
        (1, 1, 10, "2023-01-01", "2023-02-01"),
        (2, 1, 10, "2023-03-01", "2023-03-04 23:00"),
        (3, 1, 20, "2023-03-01", None),
        (4, 1, 30, None, None),
        (5, 1, 10, "2023-05-01", None),
    )
    moves_df = teacher_moves(
        spark, write_tables(tmp_path, employments_employment=employments)
    )
    assert to_multiset(moves_df) == to_multiset(
        [(10, 20, 1, 1, -3.0), (20, 10, 1, 1, None)]
    )


def test_center_is_dormant_without_posts_from_cutoff_through_run_date(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        centers_center=make_records(
            "id created",
            *((n, "2023-11-30 23:59:59") for n in range(1, 5)),
            (5, "2023-12-01"),
        ),
        activity_log=posts(
            "center log_date",
            *enumerate(["2023-11-30", "2023-12-01", "2024-01-15", "2024-01-16"], 1),
        ),
    )
    dormant_df = dormant_centers(spark, input_dir).select("center_id", "last_post_date")
    assert dict(dormant_df.collect()) == {1: day("2023-11-30"), 4: None}


def test_streaks_span_weekends_and_break_ties_by_earliest_start(spark, tmp_path):
    events = posts(
        "center log_date",
        *((1, f"2024-01-{day_of_month:02d}") for day_of_month in (5, 6, 8, 10, 11)),
    )
    streaks_df = center_posting_streaks(
        spark, write_tables(tmp_path, activity_log=events)
    )
    assert streaks_df.collect() == [(1, 4, 2, 2, day("2024-01-05"), day("2024-01-08"))]


def test_retention_treats_leaving_on_checkpoint_as_churn_and_skips_future_checkpoints(
    spark, tmp_path
):
    enrollments = make_records(
        "center_id date_approved date_left",
        (1, "2023-12-16", "2024-01-15 23:59"),
        (1, "2023-12-16", "2024-01-16"),
        (1, "2023-12-17", None),
    )
    input_dir = write_tables(
        tmp_path, centers_center=[{"id": 1}], enrollments_enrollment=enrollments
    )
    assert enrollment_retention(spark, input_dir).collect() == [
        (day("2023-12-01"), "not_kr", 30, 2, 1, 0.5)
    ]


def test_adjacent_enrollments_do_not_overlap(spark, tmp_path):
    enrollments = make_records(
        "id child_id date_approved date_left",
        (1, 1, "2023-01-01", "2023-02-01"),
        (2, 1, "2023-02-01", None),
        (3, 1, "2023-03-01", "2023-03-01"),
        (4, 1, "2023-04-01", None),
    )
    overlaps_df = enrollment_overlaps(
        spark, write_tables(tmp_path, enrollments_enrollment=enrollments)
    )
    assert overlaps_df.collect() == [(2, 4, 1, at("2023-04-01"), None, False)]


def test_flags_posts_during_employment_gap(spark, tmp_path):
    timestamps = ["2023-02-01", "2023-02-01 00:00:01", "2023-03-01"]
    input_dir = write_tables(
        tmp_path,
        employments_employment=make_records(
            "id user_id center_id date_approved date_left",
            (1, 5, 7, "2023-01-01", timestamps[0]),
            (2, 5, 7, timestamps[2], None),
        ),
        activity_log=posts("user_id center ts", *((5, 7, ts) for ts in timestamps)),
    )
    assert posts_after_leaving(spark, input_dir).collect() == [
        (1, 5, 7, at(timestamps[0]), 1, at(timestamps[1]))
    ]


def test_order_and_refund_reconciliation_counts_duplicates_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        order_table=make_records(
            "order_id order_quantity order_payment_price",
            (1, 1, 10),
            (2, 0, None),
            (3, 1, 10),
        ),
        order_item=make_records(
            "item_id order_id product_quantity product_sale_price product_refund_payment_price",
            *[(1, 1, 1, 10, 4)] * 2,
            (2, 2, None, None, None),
            (3, 4, 1, 10, 5),
        ),
        refund=make_records(
            "refund_id item_id status refund_payment_price",
            *[(1, 1, "completed", 4)] * 2,
            (2, 2, "completed", 1),
            (3, 3, "rejected", 5),
        ),
    )
    mismatches_df = order_reconciliation(spark, input_dir).select("order_id", "problem")
    assert dict(mismatches_df.collect()) == {2: "price", 3: "no_lines", 4: "no_header"}
    assert to_multiset(refund_reconciliation(spark, input_dir)) == to_multiset(
        [(2, "line_too_low", 0, 1), (3, "line_too_high", 5, 0)]
    )


def test_value_quality_checks_handle_boundary_cases(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        push_device=make_records(
            "push_type", ("apns",), ("apns",), ("APNS ",), ("apns_sandbox",)
        ),
        enrollments_enrollment=make_records(
            "id is_approved date_approved date_left",
            (1, False, "2023-01-01", "2023-01-01"),
            (2, True, "2023-01-02", "2023-01-01"),
            (3, None, "2023-01-01", None),
        ),
        activity_log=posts(
            "center ts log_date",
            (1, "2024-01-01 23", "2024-01-02"),
            (2, "2024-01-01", "2024-01-01"),
        ),
    )
    assert category_spellings(spark, input_dir).collect() == [
        ("push_device.push_type", "APNS ", "apns", 1)
    ]
    assert stay_contradictions(spark, input_dir).collect() == [
        ("child", 2, None, "left_before_approval")
    ]
    assert late_posts(spark, input_dir).collect() == [
        (day("2024-01-01"), 2, 1, 1, 2, 1)
    ]
