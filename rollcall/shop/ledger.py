"""The shop's monthly close. Unlike the revenue reports, it books amounts by transaction date, not order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start
from rollcall.functions.money import NET_AMOUNT_TYPE, net_of_vat, total
from rollcall.operators.columns import union_tagged
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import salted_join
from rollcall.runtime import new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.shop.records import items, orders
from rollcall.sinks.tables import write_table
from rollcall.sources.tables import Source, Tables

UNKNOWN_METHOD = "unknown"


def shop_monthly_close(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Aggregate payments and refunds by month and payment method, splitting the balance into net and VAT.

    Individual entries are written to the ``ledger`` table. Completed refunds without a date cannot be booked
    and are written to ``undated_refunds`` instead.
    """
    tables = Tables(spark, source)
    output_dir = target or new_work_dir(spark, "monthly_close")
    tables.open("order_table", "order_item", "refund")
    refunds = tables.refunds.filter(F.col("status") == "completed").dropDuplicates(
        ["refund_id"]
    )
    ledger = write_table(
        _build_ledger_entries(tables, filter_not_null(refunds, "refund_date")),
        output_dir,
        "ledger",
    )
    write_table(
        refunds.filter(F.col("refund_date").isNull()), output_dir, "undated_refunds"
    )

    is_payment = F.col("booking") == "payment"
    monthly_totals = ledger.groupBy("book_month", "payment_method").agg(
        F.count_if(is_payment).alias("payments"),
        F.count_if(~is_payment).alias("refunds"),
        total(F.when(is_payment, F.col("amount"))).alias("charged"),
        total(F.when(~is_payment, F.col("amount"))).alias("refunded"),
    )
    balance = F.col("charged") - F.col("refunded")
    net = net_of_vat(balance, settings)
    return monthly_totals.withColumns(
        {"net": net, "vat": (balance - net).cast(NET_AMOUNT_TYPE)}
    )


def _build_ledger_entries(tables: Tables, refunds: DataFrame) -> DataFrame:
    def build_columns(id_col: str, timestamp_col: str, amount_col: str) -> list[Column]:
        return [
            F.col(id_col).alias("source_id"),
            F.col("order_id"),
            F.col(timestamp_col).alias("booked_at"),
            month_start(timestamp_col).alias("book_month"),
            F.coalesce("payment_method", F.lit(UNKNOWN_METHOD)).alias("payment_method"),
            F.zeroifnull(amount_col).alias("amount"),
        ]

    payments = filter_not_null(
        orders(tables, "payment_date", "payment_method", "order_payment_amount"),
        "payment_date",
    )
    with_order = salted_join(refunds, items(tables, "order_id"), ["item_id"], "left")
    with_method = salted_join(
        with_order, orders(tables, "payment_method"), ["order_id"], "left"
    )
    return union_tagged(
        {
            "payment": payments.select(
                *build_columns("order_id", "payment_date", "order_payment_amount")
            ),
            "refund": with_method.select(
                *build_columns("refund_id", "refund_date", "refund_payment_price")
            ),
        },
        "booking",
    )
