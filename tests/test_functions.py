"""Test column expressions against equivalent Python calculations."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st

from rollcall.functions import dates
from rollcall.functions.money import net_of_vat
from rollcall.settings import DEFAULTS

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), min_size=50),
    st.sampled_from(["1.1", "1.19", "1.077"]),
)
@example([-(2**63), 2**63 - 1, *range(-12, 13)], "1.1")
def test_net_of_vat_is_exact_for_any_bigint(spark, amounts, divisor):
    net_col = net_of_vat("value", replace(DEFAULTS, vat_divisor=Decimal(divisor)))
    for gross, actual in (
        spark.createDataFrame(amounts, "long").select("value", net_col).collect()
    ):
        with localcontext(prec=60):
            assert actual == (gross / Decimal(divisor)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )


@few_examples
@given(st.lists(st.dates(date(1900, 1, 1), date(2200, 1, 1)), min_size=50))
def test_date_expressions_match_python(spark, days):
    columns = [
        dates.week_start("value"),
        *dates.previous_month_bounds("value"),
        dates.dated_name_column("x", "value"),
    ]
    for day, monday, first, last, name in (
        spark.createDataFrame(days, "date").select("value", *columns).collect()
    ):
        assert monday == day - timedelta(days=day.weekday())
        assert last == day.replace(day=1) - timedelta(days=1)
        assert first == replace(DEFAULTS, run_date=day).cutoff
        assert name == dates.dated_name("x", day)


def test_working_day_numbers_are_consecutive_across_unix_epoch(spark):
    dates_df = spark.createDataFrame(
        [date(1969, 12, 1) + timedelta(days=n) for n in range(70)], "date"
    )
    working_days_df = dates_df.filter(dates.is_working_day("value")).orderBy("value")
    day_numbers = [
        row[0]
        for row in working_days_df.select(dates.working_day_number("value")).collect()
    ]
    assert day_numbers == list(range(day_numbers[0], day_numbers[0] + 50))
