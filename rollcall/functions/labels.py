"""Reporting categories for centers and devices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.settings import Settings

# Output column name for a center's country. The user country column is just ``alpha2``.
CENTER_COUNTRY = "address__country__alpha2"


def center_country() -> Column:
    """Return the smallest country code among a center's addresses, so address order does not matter."""
    return F.array_min("addresses.alpha2")


def is_home(country: Column, settings: Settings) -> Column:
    """Check whether ``country`` is the home country. Null-safe: a null country counts as abroad."""
    return country.eqNullSafe(settings.home_country)


def kind_label(country: Column, kind: Column, settings: Settings) -> Column:
    """Return ``kind`` for home-country centers and the abroad label for all others.

    A null kind stays null in the home country, so reports drop it, but is still counted for centers abroad.
    """
    return F.when(is_home(country, settings), kind).otherwise(settings.abroad_label)


def platform_label(push_type_col: str) -> Column:
    """Return ``ios`` if the push type is exactly ``apns``, otherwise ``android``."""
    return F.when(F.col(push_type_col) == "apns", "ios").otherwise("android")


def normalize_text(text_col: str) -> Column:
    """Remove spaces and lowercase ASCII letters. Other characters are unchanged, regardless of locale."""
    return F.translate(text_col, ascii_uppercase + " ", ascii_lowercase)
