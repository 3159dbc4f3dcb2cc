"""Conversion metrics for book drafts. Each draft is counted once, in its latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import month_start
from rollcall.operators.counting import filter_not_null
from rollcall.settings import DEFAULTS, Settings
from rollcall.shop.records import drafts_with_outcome
from rollcall.sources.schemas import DRAFT_FILTERS
from rollcall.sources.tables import Source, Tables


def workspace_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count drafts at each funnel stage (finished, in cart, bought) by creation month and device platform.

    ``bought_otherwise`` counts purchased drafts whose state shows a skipped stage.
    """
    columns = ["created_at", "device_os", "task_progress", "in_cart"]
    drafts = filter_not_null(
        drafts_with_outcome(Tables(spark, source), settings, *columns), "created_at"
    )
    is_finished = F.col("task_progress").eqNullSafe("100%")
    is_finished_and_in_cart = is_finished & F.col("in_cart").eqNullSafe("Y")
    return (
        drafts.fillna("unknown", ["device_os"])
        .groupBy(month_start("created_at").alias("created_month"), "device_os")
        .agg(
            F.count("*").alias("drafts"),
            F.count_if(is_finished).alias("finished"),
            F.count_if(is_finished_and_in_cart).alias("carted"),
            F.count_if(is_finished_and_in_cart & F.col("bought")).alias("bought"),
            F.count_if(~is_finished_and_in_cart & F.col("bought")).alias(
                "bought_otherwise"
            ),
        )
    )


def workspace_filter_usage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return draft counts and purchase rates by content-exclusion filter and state (on, off or unknown)."""
    drafts = drafts_with_outcome(Tables(spark, source), settings, *DRAFT_FILTERS)
    filter_state = (
        F.when(F.col("flag") == "Y", "on")
        .when(F.col("flag") == "N", "off")
        .otherwise("unknown")
    )
    return (
        drafts.unpivot("bought", list(DRAFT_FILTERS), "filter_name", "flag")
        .groupBy("filter_name", filter_state.alias("setting"))
        .agg(F.count("*").alias("drafts"), F.count_if("bought").alias("bought"))
        .withColumn("buy_rate", F.col("bought") / F.col("drafts"))
    )
