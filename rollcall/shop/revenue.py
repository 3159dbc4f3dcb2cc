"""Revenue net of VAT by product, center and buyer cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start, calendar_months_between
from rollcall.functions.money import net_total, total
from rollcall.operators.counting import filter_not_null
from rollcall.plans.affiliation import assign_primary_center
from rollcall.plans.centers import center_profiles
from rollcall.settings import DEFAULTS, Settings
from rollcall.shop import records
from rollcall.sources.tables import Source, Tables


def monthly_product_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate orders, units and revenue by product and payment month, ranked by revenue within each month."""
    tables = Tables(spark, source)
    sold = records.sold_items(
        tables,
        settings,
        "order_id",
        "product_sku",
        "product_quantity",
        "product_settle_price",
    )
    per_order = (
        filter_not_null(sold, "product_sku")
        .groupBy("order_id", "product_sku")
        .agg(
            F.sum("product_quantity").alias("units"),
            F.sum("product_settle_price").alias("gross"),
        )
    )
    per_month = (
        per_order.join(
            filter_not_null(records.orders(tables, "payment_date"), "payment_date"),
            "order_id",
        )
        .groupBy(month_start("payment_date").alias("pay_month"), "product_sku")
        .agg(
            F.count("*").alias("order_count"),
            total("units").alias("units"),
            net_total("gross", settings).alias("revenue"),
        )
    )
    # Window partitions are bounded by the catalog size: each month has one row per product.
    rank_window = Window.partitionBy("pay_month").orderBy(F.desc("revenue"))
    return per_month.withColumn(
        "rank_in_month", F.rank().over(rank_window).cast("long")
    )


def center_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate revenue by each buyer's primary center. Buyers without a center are excluded."""
    tables = Tables(spark, source)
    per_buyer = (
        records.sold_items(tables, settings, "user_id", "product_settle_price")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("product_settle_price").alias("gross"),
        )
    )
    return (
        per_buyer.join(
            assign_primary_center(
                tables, center_profiles(tables).select("center_id", "kind")
            ),
            "user_id",
        )
        .groupBy("center_id", "kind")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("item_count").alias("item_count"),
            net_total("gross", settings).alias("revenue"),
        )
    )


def buyer_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate repeat purchases and revenue by cohort (month of first payment) and months elapsed."""
    orders = records.orders(
        Tables(spark, source), "user_id", "payment_date", "order_settle_amount"
    )
    buyer_months = (
        filter_not_null(orders, "user_id", "payment_date")
        .groupBy("user_id", month_start("payment_date").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("order_settle_amount").alias("gross"),
        )
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    stats = buyer_months.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(
        F.count("*").alias("buyers"),
        F.sum("order_count").alias("order_count"),
        net_total("gross", settings).alias("revenue"),
    )
    cohort_size = F.first("buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    buyer_share = (F.col("buyers") / cohort_size).alias("buyer_share")
    return stats.select(
        "cohort_month", "months_since", "buyers", "order_count", buyer_share, "revenue"
    )
