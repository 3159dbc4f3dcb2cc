"""Business rules that can be configured per run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

# Menus in which a create action counts as a post.
POST_MENUS = ("report", "album", "notice")

# Statuses of a sold order line: in production, packing, in transit, delivered, partially refunded.
SOLD_STATUSES = ("상품 준비중", "배송 준비중", "배송중", "배송 완료", "부분 환불")


@dataclass(frozen=True)
class Settings:
    """The run date and business rules for a single run.

    The library never uses the system date. The log date, cutoff and snapshot names are all derived
    from ``run_date``, so results stay consistent if a job crosses midnight or is rerun later.

    ``active_center_limit`` limits active centers to the top N by daily post count; ``None`` includes
    every center that posted.
    """

    run_date: date
    home_country: str = "KR"
    post_menus: tuple[str, ...] = POST_MENUS
    active_center_limit: int | None = 50_000
    sold_statuses: tuple[str, ...] = SOLD_STATUSES
    vat_divisor: Decimal = Decimal("1.1")

    @property
    def month_start(self) -> date:
        """The first day of the run date's month."""
        return self.run_date.replace(day=1)

    @property
    def cutoff(self) -> date:
        """The first day of the previous month. "Recent" means on or after this date, with no upper bound."""
        return (self.month_start - timedelta(days=1)).replace(day=1)

    @property
    def abroad_label(self) -> str:
        """The ``kind`` label reported for all records outside the home country."""
        return f"not_{self.home_country.lower()}"


# Used when a report is called without settings. Scheduled runs pass their own date.
DEFAULTS = Settings(run_date=date(2024, 1, 15))
