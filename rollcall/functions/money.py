"""Amounts net of VAT, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.settings import Settings

NET_AMOUNT_TYPE = "decimal(23,4)"

# Fits any bigint, with enough scale to avoid double rounding at the quotient's fourth decimal place.
_GROSS_AMOUNT_TYPE = "decimal(27,8)"


def net_of_vat(gross: Column | str, settings: Settings) -> Column:
    """Remove VAT from a gross amount, rounding to four decimal places. Nulls are preserved."""
    amount = F.col(gross) if isinstance(gross, str) else gross
    return (amount.cast(_GROSS_AMOUNT_TYPE) / F.lit(settings.vat_divisor)).cast(
        NET_AMOUNT_TYPE
    )


def total(amount: Column | str) -> Column:
    """Sum ``amount``, ignoring nulls and returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def net_total(gross: Column | str, settings: Settings) -> Column:
    """Sum gross amounts before removing VAT, so rounding errors do not accumulate."""
    return net_of_vat(total(gross), settings)
