"""Test the monthly reports against hand-computed results for a small service dataset."""

from dataclasses import replace

import pytest

from rollcall.plans import activity, affiliation, extracts, leavers, reports
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Tables
from tests.support import to_multiset, configured, day, make_records, write_tables
from tests.tiny_service import TINY_SERVICE


@pytest.fixture(scope="module")
def service(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("service"), **TINY_SERVICE)


@pytest.mark.parametrize(
    ("run_date", "cutoff"),
    [
        ("2024-01-15", "2023-12-01"),
        ("2024-03-01", "2024-02-01"),
        ("2024-03-31", "2024-02-01"),
    ],
)
def test_cutoff_is_first_day_of_previous_month(run_date, cutoff):
    assert Settings(day(run_date)).cutoff == day(cutoff)


def test_user_affiliation_uses_first_link_to_existing_center(spark, service):
    center_by_user = dict(
        affiliation.user_affiliation(spark, service)
        .select("user_id", "center_id")
        .collect()
    )
    assert center_by_user == {
        10: 1,
        11: 1,
        12: 2,
        20: 2,
        21: 4,
        22: 3,
        30: 1,
        32: 1,
        33: 5,
    }


def test_user_count(spark, service):
    assert to_multiset(reports.user_count(spark, service)) == to_multiset(
        [
            ("admin", "daycare", 2),
            ("admin", "kinder", 1),
            ("parent", "daycare", 1),
            ("teacher", "kinder", 1),
            ("parent", "not_kr", 2),
            ("teacher", "not_kr", 1),
        ]
    )


def test_center_count_includes_unknown_kind_only_for_foreign_centers(spark, service):
    counts = dict(reports.center_count(spark, service).collect())
    assert counts == {"academy": 1, "daycare": 1, "kinder": 1, "not_kr": 2}


def test_home_country_determines_domestic_split_and_foreign_label(spark, service):
    counts = dict(
        reports.center_count(
            spark, service, replace(DEFAULTS, home_country="JP")
        ).collect()
    )
    assert counts == {"daycare": 1, "not_jp": 5}


@pytest.mark.parametrize("limit", [50_000, None, 2])
def test_top_active_centers_break_ties_by_lowest_id(spark, service, limit):
    ranked_df = activity.top_active_centers(
        spark, service, replace(DEFAULTS, active_center_limit=limit)
    )
    assert to_multiset(ranked_df) == to_multiset(
        [(1, 2, 1), (0, 1, 2), (4, 1, 3), (5, 1, 4)][:limit]
    )


def test_unknown_center_counts_toward_active_center_limit(spark, service):
    details_df = activity.active_center_details(
        spark, service, replace(DEFAULTS, active_center_limit=2)
    )
    assert [row.center_id for row in details_df.collect()] == [1]


@pytest.mark.parametrize(
    ("run_date", "expected"),
    [("2024-01-15", {"daycare": 1, "not_kr": 1}), ("2024-01-20", {"not_kr": 0})],
)
def test_active_center_pivot_has_only_observed_kinds_plus_foreign_column(
    spark, service, run_date, expected
):
    settings = Settings(day(run_date))
    pivoted_df = reports.active_center_row(
        activity.active_center_labels(Tables(spark, service), settings), settings
    )
    assert [row.asDict() for row in pivoted_df.collect()] == [expected]


def test_pivot_raises_when_max_values_is_exceeded(spark, service):
    with configured(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError, match="over 2 values"
    ):
        reports.active_user(spark, service)


def test_active_user(spark, service):
    assert dict(reports.active_user(spark, service).collect()) == {
        "admin": 1,
        "parent": 2,
        "teacher": 1,
    }


def test_android_push_services_are_counted_separately(spark, service):
    expected = [("ios", "17", 2), ("android", "14", 1), ("android", "14", 1)]
    assert to_multiset(reports.device_ver(spark, service)) == to_multiset(expected)


def test_left_teachers_includes_rehired_teacher(spark, service):
    assert leavers.left_teachers(spark, service).select("id", "user_id").collect() == [
        (2, 20)
    ]


def test_left_parents_matches_any_departed_child_and_ignores_null_flags(spark, service):
    assert leavers.left_parents(spark, service).select(
        "child_id", "user_id"
    ).collect() == [(100, 30)]


def test_center_directory_has_one_row_per_address_and_admin(spark, service):
    row_counts = dict(
        extracts.center_directory(spark, service).groupBy("center_id").count().collect()
    )
    assert row_counts == {1: 2, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1}


def test_affiliation_ignores_links_without_teacher_or_parent_record(spark, tmp_path):
    source = write_tables(
        tmp_path,
        centers_center=TINY_SERVICE["centers_center"],
        users_user=make_records(
            "id type alpha2", (1, "teacher", "KR"), (2, "parent", "KR")
        ),
        employments_employment=make_records(
            "id teacher_id user_id center_id", (1, 5, 1, 1), (2, None, 1, 2)
        ),
        families_child=make_records("id parent_id user_id", (1, None, 2)),
        enrollments_enrollment=make_records("id child_id center_id", (1, 1, 1)),
    )
    assert to_multiset(reports.user_count(spark, source)) == to_multiset(
        [("teacher", "daycare", 1), ("parent", "not_kr", 1)]
    )
