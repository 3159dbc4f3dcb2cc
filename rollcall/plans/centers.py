"""Center dimension views that reports join to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import CENTER_COUNTRY, center_country, kind_label
from rollcall.operators.counting import filter_not_null
from rollcall.settings import Settings
from rollcall.sources.tables import Tables


def center_profiles(tables: Tables) -> DataFrame:
    """Return one row per center with its descriptive attributes and resolved country."""
    return tables.centers.select(
        F.col("id").alias("center_id"),
        "name",
        "kind",
        F.col("type_name").alias("type__name"),
        "status",
        center_country().alias(CENTER_COUNTRY),
    )


def center_labels(tables: Tables, settings: Settings, *columns: str) -> DataFrame:
    """Return every center with its nullable reporting label as ``kind``, plus any extra ``columns``."""
    label = kind_label(center_country(), F.col("kind"), settings)
    return tables.centers.select(
        F.col("id").alias("center_id"), label.alias("kind"), *columns
    )


def labelled_centers(tables: Tables, settings: Settings, *columns: str) -> DataFrame:
    """Return ``center_labels``, excluding domestic centers whose kind is unknown."""
    return filter_not_null(center_labels(tables, settings, *columns), "kind")
