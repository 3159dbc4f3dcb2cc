"""Reports that join order lines with their orders, refunds and drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import days_between, month_start
from rollcall.functions.money import net_of_vat, net_total, total
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import salted_join
from rollcall.runtime import materialize, new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.shop import records
from rollcall.sinks.tables import write_table
from rollcall.sources.tables import Source, Tables


def order_item_facts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write one row per sold order line with its payment, completed refunds and current draft."""
    tables = Tables(spark, source)
    tables.open("order_item", "order_table", "refund", "workspace")
    item_cols = ["order_id", "user_id", "product_sku", "ws_id"]
    sold = records.sold_items(tables, settings, *item_cols, "product_settle_price")
    items = materialize(sold.join(records.refunds_per_item(tables), "item_id", "left"))
    # Give this side its own shuffle too, so Spark can split a join partition skewed by a very large order.
    payments = records.orders(tables, "payment_method", "payment_date").hint(
        "rebalance"
    )
    drafts = records.current_drafts(tables, "status", "device_os").toDF(
        "ws_id", "ws_status", "device_os"
    )

    facts = (
        salted_join(items, drafts, ["ws_id"], "left")
        .join(payments, "order_id", "left")
        .select(
            "item_id",
            *item_cols,
            net_of_vat("product_settle_price", settings).alias("revenue"),
            "payment_method",
            "payment_date",
            F.zeroifnull("refunds").alias("refunds"),
            net_of_vat(F.zeroifnull("refunded_gross"), settings).alias("refunded"),
            "ws_status",
            "device_os",
        )
    )
    return write_table(facts, target or new_work_dir(spark, "shop"), "order_item_facts")


def order_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose header and lines do not match, with the first failed check. Amounts include VAT."""
    tables = Tables(spark, source)
    headers = records.orders(tables, "order_quantity", "order_payment_price")
    lines = filter_not_null(
        records.items(tables, "order_id", "product_quantity", "product_sale_price"),
        "order_id",
    )
    line_totals = lines.groupBy("order_id").agg(
        total("product_quantity").alias("line_quantity"),
        total("product_sale_price").alias("line_price"),
    )
    mismatch_type = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(F.col("line_quantity").isNull(), "no_lines")
        .when(~F.col("order_quantity").eqNullSafe(F.col("line_quantity")), "quantity")
        .when(~F.col("order_payment_price").eqNullSafe(F.col("line_price")), "price")
    )
    joined = headers.withColumn("has_header", F.lit(True)).join(
        line_totals, "order_id", "full"
    )
    results = joined.select(
        "order_id",
        mismatch_type.alias("problem"),
        F.col("order_quantity").alias("header_quantity"),
        "line_quantity",
        F.col("order_payment_price").alias("header_price"),
        "line_price",
    )
    return filter_not_null(results, "problem")


def vendor_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each vendor's refund rate and median days to dispatch by order month.

    The median is exact. Spark buffers one counter per distinct number of days rather than every row.
    """
    tables = Tables(spark, source)
    items = filter_not_null(
        records.items(tables, "vendor_id", "order_date", "invoice_date"),
        "vendor_id",
        "order_date",
    )
    is_dispatched = F.col("invoice_date") >= F.col("order_date")
    return (
        items.join(records.refunds_per_item(tables), "item_id", "left")
        .groupBy("vendor_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("item_count"),
            F.count("refunds").alias("refunded_items"),
            (F.count("refunds") / F.count("*")).alias("refund_rate"),
            net_total("refunded_gross", settings).alias("refunded"),
            F.median(
                F.when(is_dispatched, days_between("order_date", "invoice_date"))
            ).alias("median_dispatch_days"),
        )
    )


def refund_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines whose recorded refund amount differs from the sum of their completed refunds.

    Revenue is derived from the order line, so every mismatch misstates revenue. Amounts include VAT.
    """
    tables = Tables(spark, source)
    lines = records.items(tables, "product_refund_payment_price").select(
        "item_id", F.zeroifnull("product_refund_payment_price").alias("line_amount")
    )
    refunded = F.zeroifnull("refunded_gross")
    mismatch_type = (
        F.when(F.col("line_amount").isNull(), "no_line")
        .when(F.col("line_amount") < refunded, "line_too_low")
        .when(F.col("line_amount") > refunded, "line_too_high")
    )
    joined = lines.join(
        filter_not_null(records.refunds_per_item(tables), "item_id"), "item_id", "full"
    )
    results = joined.select(
        "item_id",
        mismatch_type.alias("problem"),
        "line_amount",
        refunded.alias("refund_amount"),
    )
    return filter_not_null(results, "problem")
