"""Business-rule predicates shared across reports for consistency.

String comparisons are case- and whitespace-sensitive, and nulls never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.settings import Settings


def is_create() -> Column:
    """Match create events in any menu."""
    return F.col("action") == "create"


def is_post(settings: Settings) -> Column:
    """Match log events in which a center created a report, an album or a notice."""
    return (
        is_create()
        & F.col("menu").isin(*settings.post_menus)
        & F.col("center").isNotNull()
    )


def is_recent(timestamp_col: str, settings: Settings) -> Column:
    """Match timestamps at or after midnight on the first of last month, with no upper bound."""
    return F.col(timestamp_col) >= F.lit(settings.cutoff)


def was_approved() -> Column:
    """Match stays (employments or enrollments) that were ever approved, even if they have since ended."""
    return F.col("date_approved").isNotNull()


def is_unapproved() -> Column:
    """Match stays whose approval flag is false, which covers both pending and ended stays."""
    return ~F.col("is_approved")


def ended_recently(settings: Settings) -> Column:
    """Match stays that are no longer approved and ended on or after the first of last month."""
    return is_unapproved() & is_recent("date_left", settings)


def is_current() -> Column:
    """Match approved stays with no end date."""
    return F.col("is_approved") & F.col("date_left").isNull()


def is_sold(settings: Settings) -> Column:
    """Match paid order lines that were neither cancelled nor fully refunded."""
    return F.col("product_status").isin(*settings.sold_statuses)
