"""Load the shop's order-line export from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.runtime import stage
from rollcall.sinks.tables import write_table
from rollcall.sources.shop_exports import CORRUPT_RECORD_COLUMN, read_export


def load_item_export(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load valid records into the ``order_item`` input table and invalid ones into ``order_item_quarantine``.

    Records are deduplicated. Returns the rows of both tables with an ``outcome`` column containing
    ``loaded`` or the first validation failure. Files with unexpected headers fail the job before
    either table is modified.
    """
    outcome = (
        F.when(
            F.col(CORRUPT_RECORD_COLUMN).isNotNull() | F.col("item_id").isNull(),
            "malformed",
        )
        .when(F.col("order_id").isNull(), "no_order")
        .when(F.zeroifnull("product_quantity") < 1, "bad_quantity")
        .when(F.col("product_settle_price").isNull(), "no_amount")
        .otherwise("loaded")
    )
    items = stage(
        read_export(spark, path, "item").distinct().withColumn("outcome", outcome)
    )
    is_valid = F.col("outcome") == "loaded"
    quarantined_df = write_table(
        items.filter(~is_valid), target, "order_item_quarantine"
    )
    loaded_df = write_table(
        items.filter(is_valid).drop("outcome", CORRUPT_RECORD_COLUMN),
        target,
        "order_item.parquet",
    )
    return loaded_df.withColumn("outcome", F.lit("loaded")).unionByName(
        quarantined_df.drop(CORRUPT_RECORD_COLUMN)
    )
