"""Deduplicated shop tables. The exports contain duplicate rows and historical draft states.

Rows are deduplicated by id alone, so a join on that id can reuse the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.money import total
from rollcall.functions.rules import is_sold
from rollcall.operators.picks import last_per_key
from rollcall.settings import Settings
from rollcall.sources.tables import Tables


def orders(tables: Tables, *columns: str) -> DataFrame:
    """Return ``order_id`` and ``columns``, with one row per order."""
    return tables.orders.select("order_id", *columns).dropDuplicates(["order_id"])


def items(tables: Tables, *columns: str) -> DataFrame:
    """Return ``item_id`` and ``columns``, with one row per order line regardless of status."""
    return tables.order_lines.select("item_id", *columns).dropDuplicates(["item_id"])


def sold_items(tables: Tables, settings: Settings, *columns: str) -> DataFrame:
    """Return ``item_id`` and ``columns``, with one row per sold order line."""
    return (
        tables.order_lines.filter(is_sold(settings))
        .select("item_id", *columns)
        .dropDuplicates(["item_id"])
    )


def refunds_per_item(tables: Tables) -> DataFrame:
    """Aggregate completed refunds per order line into a count (``refunds``) and a sum (``refunded_gross``)."""
    completed = tables.refunds.filter(F.col("status") == "completed")
    return (
        completed.select("refund_id", "item_id", "refund_payment_price")
        .distinct()
        .groupBy("item_id")
        .agg(
            F.count("*").alias("refunds"),
            total("refund_payment_price").alias("refunded_gross"),
        )
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the most recently modified state of each draft."""
    return last_per_key(states, ["workspace_id"], ["modified_at"])


def current_drafts(tables: Tables, *columns: str) -> DataFrame:
    """Return ``workspace_id`` and ``columns`` from the latest state of each draft."""
    return get_latest_states(
        tables.workspaces.select("workspace_id", "modified_at", *columns)
    ).drop("modified_at")


def drafts_with_outcome(tables: Tables, settings: Settings, *columns: str) -> DataFrame:
    """Return ``current_drafts`` with a ``bought`` flag that is true if a sold order line references the draft."""
    sold = tables.order_lines.filter(is_sold(settings)).select(
        F.col("ws_id").alias("workspace_id")
    )
    bought = sold.distinct().withColumn("bought", F.lit(True))
    return (
        current_drafts(tables, *columns)
        .join(bought, "workspace_id", "left")
        .fillna(False, ["bought"])
    )
