"""Verify that every exact report matches its SQL definition and the result shape its consumers rely on."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rollcall import catalog
from rollcall.definitions import get_sql_definition
from tests.support import assert_matches_sql, physical_plan, result_shapes

REPORTS = catalog.discover_reports()
EXACT_REPORTS = [name for name, report in REPORTS.items() if get_sql_definition(report)]
APPROXIMATE_REPORTS = sorted(set(REPORTS) - set(EXACT_REPORTS))
SHAPES = result_shapes(Path(__file__).parent)


def check_report(spark, name, folder):
    result_df = REPORTS[name](spark, folder)
    assert_matches_sql(
        result_df, get_sql_definition(REPORTS[name]), folder, SHAPES.get(name)
    )
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in physical_plan(result_df)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected report checks concurrently, since each one uses only a single core."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if getattr(item, "function", None) is test_report_matches_its_sql
    ]
    data_dirs = {data: request.getfixturevalue(data) for _, data in cases}
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data): pool.submit(check_report, spark, name, data_dirs[data])
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_its_sql(checks, name, data):
    checks[name, data].result()


def test_expected_shapes_reference_existing_reports():
    assert set(SHAPES) <= set(REPORTS)
