"""Boundary tests for growth, engagement, device and account reports, with hand-computed expected results."""

from rollcall.insights.centers import center_scorecard
from rollcall.insights.devices import active_user_device_ver, push_audience
from rollcall.insights.engagement import (
    active_center_changes,
    monthly_active_centers,
    rolling_active_users,
)
from rollcall.insights.growth import (
    early_leaver_cohorts,
    monthly_new_centers,
    monthly_new_users,
    user_country_totals,
)
from rollcall.insights.stays import center_headcount_history
from rollcall.quality.accounts import role_conflicts, user_count_reconciliation
from rollcall.quality.links import link_audit
from tests.support import to_multiset, day, posts, make_records, write_tables

OCTOBER, NOVEMBER, DECEMBER, JANUARY = map(
    day, ["2023-10-01", "2023-11-01", "2023-12-01", "2024-01-01"]
)
BEFORE_CUTOFF = "2023-11-30 23:59:59"
HOME = [{"alpha2": "KR"}]
HOME_AND_ABROAD = [*HOME, {"alpha2": "JP"}]

CENTERS = make_records(
    "id kind addresses created",
    (1, "daycare", HOME, "2023-10-01"),
    (2, "daycare", HOME, "2023-10-31 23:59:59"),
    (3, "daycare", HOME, "2023-11-01"),
    (4, "daycare", HOME, "2024-01-01"),
    (5, None, HOME, "2024-01-01"),
    (6, "daycare", HOME_AND_ABROAD, "2024-01-02"),
    (7, "daycare", HOME, None),
    (8, "daycare", [{"alpha2": None}], None),
)


def test_new_user_running_total_carries_across_empty_months(spark, tmp_path):
    source = write_tables(
        tmp_path,
        centers_center=CENTERS,
        centers_admin=make_records(
            "id user_id center_id", (1, 1, 1), (2, 2, 2), (3, 6, 5)
        ),
        users_user=make_records(
            "id type alpha2 date_joined",
            (1, "parent", "KR", BEFORE_CUTOFF),
            (2, "parent", "JP", "2024-01-01"),
            (3, "parent", "KR", None),
            (4, "teacher", "KR", "2024-01-31"),
            (5, "parent", None, "2024-01-01"),
            (6, "parent", "KR", "2024-01-05"),
        ),
    )
    assert to_multiset(monthly_new_users(spark, source)) == to_multiset(
        [
            (NOVEMBER, "parent", "daycare", 1, 1),
            (JANUARY, "parent", "daycare", 1, 2),
            (JANUARY, "teacher", "not_kr", 1, 1),
        ]
    )


def test_new_centers_are_compared_with_previous_calendar_month(spark, tmp_path):
    assert to_multiset(
        monthly_new_centers(spark, write_tables(tmp_path, centers_center=CENTERS))
    ) == to_multiset(
        [
            (OCTOBER, "daycare", 2, 2, 2),
            (NOVEMBER, "daycare", 1, -1, 3),
            (JANUARY, "daycare", 1, 1, 4),
            (JANUARY, "not_kr", 1, 1, 1),
        ]
    )


def test_active_share_denominator_ignores_center_creation_date(spark, tmp_path):
    events = posts(
        "log_date center",
        ("2023-12-31", 1),
        *(("2024-01-01", center) for center in (1, 7, 7, 5, 99)),
    )
    source = write_tables(
        tmp_path, centers_center=CENTERS, activity_log=[*events, events[0]]
    )
    assert to_multiset(monthly_active_centers(spark, source)) == to_multiset(
        [(DECEMBER, "daycare", 1, 1, 0.2), (JANUARY, "daycare", 2, 3, 0.4)]
    )


def test_early_leaver_window_covers_signup_month_and_next_month(spark, tmp_path):
    user_types = enumerate(["teacher"] * 4 + ["parent"], 1)
    source = write_tables(
        tmp_path,
        users_user=make_records(
            "id type alpha2 date_joined",
            *((*user, "KR", "2023-11-15") for user in user_types),
        ),
        employments_employment=make_records(
            "id user_id is_approved date_left",
            (1, 1, False, "2023-12-31 23:59:59"),
            (2, 1, False, "2023-12-31 23:59:59"),
            (3, 2, False, "2024-01-01"),
            (4, 3, None, "2023-12-01"),
            (5, 4, False, "2023-11-01"),
            (6, 5, False, "2023-12-01"),
        ),
    )
    assert to_multiset(early_leaver_cohorts(spark, source)) == to_multiset(
        [(NOVEMBER, "teacher", 4, 2, 0.5), (NOVEMBER, "parent", 1, 0, 0.0)]
    )


def test_country_totals_are_consistent_across_grains(spark, tmp_path):
    users = make_records(
        "id alpha2 type last_login subscription third_party_consent",
        (1, "KR", "parent", "2023-12-01", True, None),
        (2, "NA", "parent", BEFORE_CUTOFF, None, True),
        (3, None, "parent", "2024-01-01", True, True),
    )
    assert to_multiset(
        user_country_totals(spark, write_tables(tmp_path, users_user=users))
    ) == to_multiset(
        [
            ("country_type", "KR", "parent", 1, 1, 1, 0),
            ("country_type", "NA", "parent", 1, 0, 0, 1),
            ("country", "KR", "all", 1, 1, 1, 0),
            ("country", "NA", "all", 1, 0, 0, 1),
            ("type", "all", "parent", 2, 1, 1, 1),
            ("total", "all", "all", 2, 1, 1, 1),
        ]
    )


def test_center_counts_as_returning_after_inactive_or_missing_week(spark, tmp_path):
    post_dates = [
        ("01-07", 1),
        ("01-07", 2),
        ("01-08", 1),
        ("01-08", 3),
        ("01-15", None),
        ("01-22", 1),
        ("02-05", 1),
    ]
    events = posts(
        "log_date center", *((f"2024-{date}", center) for date, center in post_dates)
    )
    assert to_multiset(
        active_center_changes(spark, write_tables(tmp_path, activity_log=events))
    ) == to_multiset(
        [
            (JANUARY, 2, 2, 0, 0, 0),
            (day("2024-01-08"), 2, 1, 1, 0, 1),
            (day("2024-01-15"), 0, 0, 0, 0, 2),
            (day("2024-01-22"), 1, 0, 0, 1, 0),
            (day("2024-02-05"), 1, 0, 0, 1, 0),
        ]
    )


def test_rolling_active_user_windows_span_7_and_30_days(spark, tmp_path):
    user_activity = [("01", 1), ("02", 9), ("07", 2), ("08", 2), ("30", 2), ("31", 2)]
    source = write_tables(
        tmp_path,
        users_user=make_records("id type", (1, "parent"), (2, "parent")),
        activity_log=posts(
            "log_date user_id",
            *((f"2024-01-{date}", user) for date, user in user_activity),
        ),
    )
    expected = [("01", 1, 1), ("07", 2, 2), ("08", 1, 2), ("30", 1, 2), ("31", 1, 1)]
    assert to_multiset(rolling_active_users(spark, source)) == to_multiset(
        (day(f"2024-01-{date}"), "parent", 1, wau, mau) for date, wau, mau in expected
    )


def test_scorecard_counts_distinct_current_members_and_previous_month_posts(
    spark, tmp_path
):
    events = posts(
        "log_date center",
        ("2023-12-01", 1),
        ("2023-12-31", 2),
        ("2023-11-30", 3),
        ("2024-01-01", 3),
    )
    source = write_tables(
        tmp_path,
        centers_center=make_records(
            "id kind", (1, "daycare"), (2, "daycare"), (3, "daycare"), (4, None)
        ),
        centers_admin=make_records("user_id center_id", (5, 1), (5, 1), (None, 1)),
        employments_employment=make_records(
            "user_id center_id is_approved date_left",
            *[(6, 1, True, None)] * 2,
            (7, 1, True, "2030-01-01"),
        ),
        enrollments_enrollment=make_records(
            "child_id center_id is_approved",
            (1, 1, True),
            (2, 1, True),
            (3, 1, None),
            (4, 2, True),
        ),
        activity_log=[*events, events[0]],
    )
    assert to_multiset(center_scorecard(spark, source)) == to_multiset(
        [
            (1, "daycare", 1, 1, 2, 2.0, 1, 1),
            (2, "daycare", 0, 0, 1, None, 1, 1),
            (3, "daycare", 0, 0, 0, None, 0, 3),
            (4, None, 0, 0, 0, None, 0, 1),
        ]
    )


def test_headcount_uses_inclusive_start_and_exclusive_end(spark, tmp_path):
    source = write_tables(
        tmp_path,
        employments_employment=make_records(
            "user_id center_id date_approved date_left",
            (1, 7, "2023-11-01", "2024-01-01"),
            (1, 7, "2023-11-20", "2023-12-02"),
            (None, 7, "2018-01-01", None),
        ),
        enrollments_enrollment=make_records(
            "child_id center_id date_approved date_left",
            (1, 7, "2023-12-01 00:00:01", None),
            (2, 7, "2023-12-05", "2023-10-01"),
        ),
    )
    assert to_multiset(center_headcount_history(spark, source)) == to_multiset(
        [(7, NOVEMBER, 1, 0), (7, DECEMBER, 1, 0), (7, JANUARY, 0, 1)]
    )


def test_push_audience_selects_latest_logged_in_device(spark, tmp_path):
    source = write_tables(
        tmp_path,
        users_user=make_records(
            "id subscription last_login",
            (1, True, "2023-12-01"),
            (2, True, BEFORE_CUTOFF),
            (3, None, "2024-01-01"),
        ),
        push_device=make_records(
            "id user_id push_type last_login last_logout",
            (1, 1, "apns", "2024-01-01", None),
            (2, 1, "APNS", "2024-01-01", "2023-12-31"),
            (3, 1, "apns", "2024-01-02", "2024-01-02"),
            (4, 1, None, "2024-01-03", None),
            (5, 2, "apns", "2024-01-01", None),
            (6, 3, "apns", "2024-01-01", None),
        ),
    )
    assert to_multiset(push_audience(spark, source)) == to_multiset(
        [(1, None, 2, "android", None)]
    )


def test_active_user_devices_are_counted_across_push_services(spark, tmp_path):
    devices = [
        (1, "fcm", "14"),
        (1, "gcm", "14"),
        (1, None, "9"),
        (2, "APNS", ""),
        (2, "apns", "17"),
        (3, "apns", "9"),
    ]
    source = write_tables(
        tmp_path,
        users_user=make_records(
            "id type alpha2 last_login",
            *((user, "teacher", "KR", "2023-12-01") for user in (1, 2, 3)),
        ),
        employments_employment=make_records(
            "user_id date_approved", (1, "2020-01-01"), (2, "2020-01-01"), (3, None)
        ),
        push_device=make_records("user_id push_type os", *devices),
    )
    assert to_multiset(active_user_device_ver(spark, source)) == to_multiset(
        [
            ("android", "14", 2, 1, 2 / 3),
            ("android", "", 1, 1, 1 / 3),
            ("ios", "17", 1, 1, 1.0),
        ]
    )


def test_role_conflicts_flags_invalid_types_and_requires_enrollment_for_parent_role(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        users_user=make_records(
            "id type",
            (1, "admin"),
            (2, "teacher"),
            (3, None),
            (4, "Parent"),
            (5, "teacher"),
        ),
        centers_admin=make_records("user_id center_id", (1, 7)),
        employments_employment=make_records(
            "user_id center_id", (1, 8), (2, 7), (3, None)
        ),
        families_child=make_records("id user_id", (1, 4), (2, 5), (3, 1)),
        enrollments_enrollment=make_records("child_id center_id", (1, 7), (3, 7)),
    )
    assert to_multiset(role_conflicts(spark, source)) == to_multiset(
        [
            (1, "admin", "admin,teacher,parent", 2),
            (3, None, "teacher", 0),
            (4, "Parent", "parent", 1),
        ]
    )


def test_reconciliation_assigns_first_matching_outcome_per_user(spark, tmp_path):
    reportable_users = ((user, "KR", "admin") for user in range(3, 8))
    source = write_tables(
        tmp_path,
        centers_center=CENTERS,
        users_user=make_records(
            "id alpha2 type", (1, None, None), (2, "KR", None), *reportable_users
        ),
        centers_admin=make_records(
            "id user_id center_id",
            (1, 3, 99),
            (2, 4, 8),
            (3, 5, 6),
            (4, 6, 5),
            (5, 7, 1),
        ),
    )
    dropped = ["dropped_no_country", "dropped_no_type", "dropped_no_kind"]
    counted = ["not_kr_no_center", "not_kr_no_country", "not_kr_abroad", "home"]
    assert to_multiset(user_count_reconciliation(spark, source)) == to_multiset(
        (outcome, 1, 1 / 7) for outcome in dropped + counted
    )


def test_link_audit_counts_duplicates_in_referencing_table_only(spark, tmp_path):
    source = write_tables(
        tmp_path,
        order_item=make_records("item_id order_id", *[(1, 5)] * 2),
        refund=make_records(
            "refund_id item_id", (1, 1), (2, None), (3, 8), *[(4, 9)] * 2
        ),
    )
    audit = {
        foreign_key: tuple(counts)
        for foreign_key, *counts in link_audit(spark, source).collect()
    }
    assert len(audit) == 15
    assert {
        foreign_key: counts
        for foreign_key, counts in audit.items()
        if counts != (0, 0, 0, 0)
    } == {
        "refund.item_id": (5, 1, 3, 2),
        "order_item.order_id": (2, 0, 2, 1),
        "order_item.ws_id": (2, 2, 0, 0),
    }
