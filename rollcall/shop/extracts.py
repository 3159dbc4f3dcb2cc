"""The five shop extracts: source exports with standardized column names and amounts net of VAT.

Extracts are not deduplicated, so duplicate rows and older draft states are preserved. Each has a
function that builds the DataFrame and a ``*_extract`` job that writes it and returns the written data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.definitions import same_result_as
from rollcall.functions.money import net_of_vat
from rollcall.functions.rules import is_sold
from rollcall.operators.columns import rename
from rollcall.runtime import new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.tables import write_table
from rollcall.sources.schemas import DRAFT_COUNTS
from rollcall.sources.shop_exports import HEADERS
from rollcall.sources.tables import Source, Tables

# Amount columns that the shop exports with VAT included.
ITEM_AMOUNTS = (
    "price_sale",
    "sum_price_sale",
    "product_sale_price",
    "product_discount_price",
    "product_refund_payment_price",
    "product_settle_price",
)
ORDER_AMOUNTS = (
    "order_payment_price",
    "order_discount_price",
    "order_shipping_cost",
    "order_payment_amount",
    "order_refund_payment_price",
    "order_settle_amount",
)
REFUND_AMOUNTS = ("refund_shipping_cost", "refund_payment_price")


def order_items(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sold order lines. ``revenue`` is the settled price: the total minus discount and refund."""
    sold_lines = (
        Tables(spark, source)
        .order_lines.filter(is_sold(settings))
        .drop("order_date", "product_id")
    )
    return rename(
        _exclude_vat(sold_lines, ITEM_AMOUNTS, settings),
        {"product_settle_price": "revenue"},
    )


def order_headers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all orders, regardless of status."""
    return _exclude_vat(Tables(spark, source).orders, ORDER_AMOUNTS, settings)


def refunds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all refund requests, regardless of status."""
    return _exclude_vat(Tables(spark, source).refunds, REFUND_AMOUNTS, settings)


def workspace_info(spark: SparkSession, source: Source) -> DataFrame:
    """Return each draft's owner, cart flag, content counts and device."""
    column_mapping = {
        "user_pk": "user_id",
        "created_at": "created_time",
        "modified_at": "recently_modified_time",
        "in_cart": "is_in_cart",
    }
    return rename(
        Tables(spark, source).workspaces.select(*HEADERS["workspace_info"]),
        column_mapping,
    )


def workspace_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each draft's status, seven content-exclusion settings and progress."""
    steps = Tables(spark, source).workspaces.select(*HEADERS["workspace_step"])
    return rename(steps, {"workspace_id": "ws_id", "status": "ws_status"})


@same_result_as(order_items)
def order_item_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write sold order lines to the ``order_items`` table."""
    header_mapping = _get_header_mapping(
        "item", "shipping_status", "invoice_date", "shipping_name", "invoice_number"
    )
    return _write_extract(
        order_items(spark, source, settings), target, "order_items", header_mapping
    )


@same_result_as(order_headers)
def order_header_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write all orders to the ``order_headers`` table."""
    return _write_extract(
        order_headers(spark, source, settings), target, "order_headers", {}
    )


@same_result_as(refunds)
def refund_extract(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write all refund requests to the ``refunds`` table."""
    return _write_extract(
        refunds(spark, source, settings),
        target,
        "refunds",
        _get_header_mapping("refund", "status"),
    )


@same_result_as(workspace_info)
def workspace_info_extract(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write draft owners, content counts and devices to the ``workspace_info`` table."""
    header_mapping = _get_header_mapping(
        "workspace_info", "shelf_period", *DRAFT_COUNTS
    )
    return _write_extract(
        workspace_info(spark, source), target, "workspace_info", header_mapping
    )


@same_result_as(workspace_steps)
def workspace_step_extract(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write draft settings and progress to the ``workspace_steps`` table."""
    return _write_extract(workspace_steps(spark, source), target, "workspace_steps", {})


def _exclude_vat(
    df: DataFrame, amount_cols: Sequence[str], settings: Settings
) -> DataFrame:
    return df.withColumns({name: net_of_vat(name, settings) for name in amount_cols})


def _get_header_mapping(export_name: str, *columns: str) -> dict[str, str]:
    return {name: HEADERS[export_name][name] for name in columns}


def _write_extract(
    df: DataFrame, target: str | None, table_name: str, header_mapping: dict[str, str]
) -> DataFrame:
    """Write an extract, restoring the original shop headers that downstream consumers expect."""
    target = target or new_work_dir(df.sparkSession, "shop")
    return write_table(rename(df, header_mapping), target, table_name).toDF(*df.columns)
