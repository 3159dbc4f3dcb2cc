"""Distributed row numbering and running aggregates over a whole table.

A window over a whole table, or over a heavily skewed key, runs in a single task. These operators
range-partition the rows by sort order into partitions of about equal size. Each partition is processed
independently and then offset by the totals of the preceding partitions. Only those totals, one row per
shuffle partition, are ever gathered in one place.

Spark samples the data to pick range boundaries, so the partitions are materialized before being read twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.joins import ROWS_PER_SALT, find_hot_keys
from rollcall.runtime import materialize

_SAMPLES_PER_HOT_KEY = 100


class RunningAggregate(NamedTuple):
    """An aggregate of ``column`` and the function that combines two of its partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    return RunningAggregate(
        column, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def running_max(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest)


def running_min(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.min, F.least)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order`` should have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_step": F.monotonically_increasing_id()}
        )
    )
    offsets, next_number = {}, start
    for partition_id, row_count, min_id in sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.min("_step")).collect()
    ):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    # A single JSON literal keeps the query plan small, even with thousands of offsets.
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = F.from_json(F.lit(offsets_json), "array<long>")[F.col("_slice")]
    return partitioned.select((F.col("_step") + offset).alias(output_col), *df.columns)


def with_running_aggregates(
    df: DataFrame, order: Sequence[Column | str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the current row and all preceding rows. Ties are ordered arbitrarily."""
    range_partitioned = df.repartitionByRange(*order, F.xxhash64(*df.columns))
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_slice").agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals = F.struct(
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    with_prefix_totals = partitioned.join(
        F.broadcast(totals.select("_slice", prefix_totals.alias("_before"))), "_slice"
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_prefix_totals.select(
        *df.columns,
        *(
            agg.combine(
                F.col("_before")[name], agg.aggregate(agg.column).over(running_window)
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def deduplicate_by_range(
    df: DataFrame, keys: Sequence[str], hot_key_threshold: int = ROWS_PER_SALT
) -> DataFrame:
    """Deduplicate and range-partition by ``keys`` in one shuffle. Rows sharing a key should be identical.

    All rows of a key land in one partition, so keys with over ``hot_key_threshold`` rows are first deduplicated
    map-side. Like the range boundaries, hot keys are estimated from a sample, which affects partition balance
    but not the result.
    """
    sample_interval = max(hot_key_threshold // _SAMPLES_PER_HOT_KEY, 1)
    hot_keys = materialize(
        find_hot_keys(
            df.select(*keys).sample(1 / sample_interval, seed=0),
            keys,
            hot_key_threshold // sample_interval,
        )
    )
    if not hot_keys.isEmpty():
        non_skewed, skewed = (
            df.join(F.broadcast(hot_keys), list(keys), how)
            for how in ("left_anti", "left_semi")
        )
        df = non_skewed.unionByName(skewed.dropDuplicates(list(keys))).select(
            *df.columns
        )
    return df.repartitionByRange(*keys).dropDuplicates(list(keys))


def pair_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_key_threshold: int = ROWS_PER_SALT,
) -> DataFrame:
    """Pair each row with the next row for its key, as the structs ``earlier`` and ``later``. Keys must not be null.

    Normally this takes one window and one shuffle. Only keys with over ``hot_key_threshold`` rows are
    split across range partitions.
    """
    hot_keys = materialize(find_hot_keys(df, keys, hot_key_threshold))
    if hot_keys.isEmpty():
        return _pair_within_group(df, keys, order, df.columns)
    non_skewed, skewed = (
        df.join(F.broadcast(hot_keys), list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    partitioned = materialize(
        skewed.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    row_struct = F.struct(*df.columns)
    sort_key = F.struct(*order)
    boundary_rows = partitioned.groupBy(*keys, "_slice").agg(
        F.min_by(row_struct, sort_key).alias("_first"),
        F.max_by(row_struct, sort_key).alias("earlier"),
    )
    boundary_pairs = boundary_rows.select(
        "earlier",
        F.lead("_first")
        .over(Window.partitionBy(*keys).orderBy("_slice"))
        .alias("later"),
    )
    return (
        _pair_within_group(non_skewed, keys, order, df.columns)
        .union(_pair_within_group(partitioned, [*keys, "_slice"], order, df.columns))
        .union(boundary_pairs.filter(F.col("later").isNotNull()))
    )


def _pair_within_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    next_row = F.lead(F.struct(*columns)).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.select(
        F.struct(*columns).alias("earlier"), next_row.alias("later")
    ).filter(F.col("later").isNotNull())
