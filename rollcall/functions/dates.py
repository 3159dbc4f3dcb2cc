"""Date and time column expressions.

Timestamps in the tables are timezone-naive. These helpers never convert them to an instant, so
results do not depend on the session time zone or its daylight-saving gaps.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date suffix format for index and folder names, in Spark and strftime syntax.
NAME_DATE_PATTERN = "yyyy.MM.dd"
NAME_DATE_STRFTIME = "%Y.%m.%d"

_REFERENCE_MONDAY = date(1970, 1, 5)


def day_of(timestamp: Column | str) -> Column:
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(day_of(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; negative if the end date is earlier."""
    return F.datediff(day_of(end), day_of(start))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.months_between(month_start(end), month_start(start)).cast("int")


def previous_month_bounds(timestamp: Column | str) -> tuple[Column, Column]:
    """Return the first and last day of the month before ``timestamp``."""
    first_of_month = month_start(timestamp)
    return F.add_months(first_of_month, -1), F.date_sub(first_of_month, 1)


def is_working_day(day: Column | str) -> Column:
    return F.weekday(day) < 5


def working_day_number(day: Column | str) -> Column:
    """Return a sequential working-day index in which each Monday directly follows the previous Friday."""
    weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    return weeks * 5 + F.weekday(day)


def format_timestamp(timestamp_col: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, avoiding the time zone conversion that ``date_format`` performs."""
    return F.substring_index(F.col(timestamp_col).cast("string"), ".", 1)


def dated_name(prefix: str, day: date) -> str:
    """The name of a day's index or folder, such as ``user_count-2024.01.15``."""
    return f"{prefix}-{day.strftime(NAME_DATE_STRFTIME)}"


def dated_name_column(prefix: str, day: Column | str) -> Column:
    """Build the equivalent of ``dated_name`` for a date column."""
    return F.concat(F.lit(f"{prefix}-"), F.date_format(day, NAME_DATE_PATTERN))


def parse_date_from_name(name: Column | str) -> Column:
    """Parse the date suffix of a name built by ``dated_name``."""
    return F.to_date(F.substring_index(name, "-", -1), NAME_DATE_PATTERN)
