"""Test sketch estimates against exact results, at cardinalities high enough to force approximation."""

from collections import defaultdict

import duckdb
import pytest

from rollcall.insights import estimates
from rollcall.sources.tables import Tables
from tests.support import to_multiset, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    duckdb.sql("""
        SELECT n AS event_id, DATE '2023-12-18' + (n % 28)::INTEGER AS log_date, NULL::TIMESTAMP AS ts,
            'chat' AS menu, 'read' AS action,
            CASE WHEN n % 3 = 0 THEN 0 ELSE exp((hash(n) % 100000) / 7000)::BIGINT END AS center,
            nullif(hash(n, 1) % 200000, 0)::BIGINT AS user_id, n AS post_id, '' AS message
        FROM range(400000) AS numbers (n)
        """).write_parquet(f"{input_dir}/activity_log.parquet")
    return input_dir


@pytest.fixture(params=["awkward", "crowded"])
def log_folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_distinct_counts_are_within_five_percent(spark, log_folder):
    _, exact = run_sql(
        """
        SELECT grain, date_trunc(grain, log_date)::DATE, count(DISTINCT user_id), count(DISTINCT center)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity_log) GROUP BY ALL
        """,
        log_folder,
    )
    expected = {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, counts in index_by_key(exact).items()
    }
    assert (
        index_by_key(estimates.approx_active_counts(spark, log_folder).collect())
        == expected
    )


def test_incrementally_stored_sketches_match_full_recompute(spark, awkward, tmp_path):
    log_df = Tables(spark, awkward).log
    estimates.store_daily_sketches(
        log_df.filter("log_date < '2024-01-16'"), str(tmp_path)
    )
    sketches_df = estimates.store_daily_sketches(
        log_df.filter("log_date >= '2024-01-15'"), str(tmp_path)
    )
    assert to_multiset(estimates.estimate_period_counts(sketches_df)) == to_multiset(
        estimates.approx_active_counts(spark, awkward)
    )


def test_returning_user_error_is_within_five_percent_of_union_size(spark, log_folder):
    _, weekly_rows = run_sql(
        """
        SELECT date_trunc('week', log_date)::DATE, list(DISTINCT user_id)
        FROM activity_log WHERE user_id IS NOT NULL GROUP BY ALL
        """,
        log_folder,
    )
    users_by_week = {week: set(ids) for week, ids in weekly_rows}
    estimated = index_by_key(
        estimates.approx_returning_users(spark, log_folder).collect()
    )

    assert set(estimated) == {
        (first, later)
        for first in users_by_week
        for later in users_by_week
        if first < later
    }
    for (first, later), (cohort_size, returning_count) in estimated.items():
        assert cohort_size == pytest.approx(len(users_by_week[first]), rel=0.05, abs=2)
        tolerance = max(3, 0.05 * len(users_by_week[first] | users_by_week[later]))
        assert returning_count == pytest.approx(
            len(users_by_week[first] & users_by_week[later]), abs=tolerance
        )
        assert 0 <= returning_count <= cohort_size


def test_busy_centers_include_all_heavy_hitters_and_no_infrequent_centers(
    spark, log_folder
):
    _, rows = run_sql(
        """
        SELECT date_trunc('month', log_date)::DATE AS month, center, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM activity_log WHERE center IS NOT NULL GROUP BY month, center
        """,
        log_folder,
    )
    exact = index_by_key(rows)
    estimated = index_by_key(estimates.approx_busy_centers(spark, log_folder).collect())

    assert {
        key for key, (count, total) in exact.items() if count >= 0.001 * total
    } <= set(estimated)
    for key, (estimate, month_total) in estimated.items():
        count, total = exact[key]
        assert (
            month_total == total
            and count >= 0.0005 * total
            and abs(estimate - count) <= 0.0005 * total
        )


@pytest.mark.parametrize("data", ["awkward", "large"])
def test_stay_quantiles_are_observed_durations_within_rank_tolerance(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    _, stays = run_sql(
        """
        SELECT role, CASE WHEN list_min([a.alpha2 FOR a IN addresses]) = 'KR' THEN kind ELSE 'not_kr' END AS label,
            date_left::DATE - date_approved::DATE
        FROM (SELECT 'teacher' AS role, * FROM employments_employment
              UNION ALL BY NAME SELECT 'child' AS role, * FROM enrollments_enrollment)
        JOIN centers_center c ON c.id = center_id
        WHERE date_left >= date_approved AND label IS NOT NULL
        """,
        input_dir,
    )
    durations = defaultdict(list)
    for role, kind, days in stays:
        durations[role, kind].append(days)
    estimated = index_by_key(
        estimates.approx_stay_quantiles(spark, input_dir).collect()
    )

    assert {group: row[0] for group, row in estimated.items()} == {
        group: len(days) for group, days in durations.items()
    }
    for group, (group_size, *quantiles) in estimated.items():
        for probability, value in zip((0.25, 0.5, 0.9), quantiles, strict=True):
            assert value in durations[group]
            assert (
                sum(days < value for days in durations[group])
                <= (probability + 0.01) * group_size
            )
            assert (
                sum(days <= value for days in durations[group])
                >= (probability - 0.01) * group_size
            )
