"""Temporal joins and interval merging.

Joining on a key and then comparing timestamps evaluates every pair of rows that share the key. These
operators instead sweep over both sides in one sorted timeline, so their cost scales with the input and
output size, regardless of key skew. Keys and start times must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.columns import union_all
from rollcall.operators.joins import repartition_for_fanout, salted_join
from rollcall.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from rollcall.runtime import materialize

_NUMBERS_PER_BLOCK = 10_000

# Up to this many anchors per key, comparing each event with all of them is cheaper than sorting.
_MAX_ANCHORS_FOR_JOIN = 8


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_order: Sequence[str],
) -> DataFrame:
    """Join each event to the latest state for its key that began at or before its ``time_col``.

    ``state_order`` lists the state's start time column followed by any tiebreaker columns; the
    greatest values take precedence. Events without a matching state are dropped.
    """
    value_cols = [name for name in states.columns if name not in (*keys, *state_order)]
    state = F.struct(F.struct(*keys).alias("_key"), *state_order, *value_cols)
    timeline = union_all(
        states.select(
            *keys, F.col(state_order[0]).alias(time_col), state.alias("_state")
        ),
        events,
    )
    is_event = F.col("_state").isNull()
    # State structs sort in timeline order, so the running max is the latest state.
    cumulative = with_running_aggregates(
        timeline, [*keys, time_col, is_event], _latest=running_max("_state")
    )
    matched = cumulative.filter(is_event & (F.col("_latest._key") == F.struct(*keys)))
    return matched.select(
        *events.columns, *(f"_latest.{name}" for name in (*state_order, *value_cols))
    )


def count_following(
    anchors: DataFrame, events: DataFrame, key: str, time_col: str, duration: timedelta
) -> DataFrame:
    """Count the events for each anchor's key from its timestamp through ``duration`` later, inclusive.

    Adds the count as ``following`` and the earliest event time as ``first_following``. The anchors
    must be distinct rows.
    """
    anchors = materialize(anchors)
    hot_keys = materialize(
        anchors.groupBy(key).count().filter(F.col("count") > _MAX_ANCHORS_FOR_JOIN)
    )
    if hot_keys.isEmpty():
        return _count_by_joining(anchors, events, key, time_col, duration)
    skewed_anchors, skewed_events = (
        df.join(hot_keys, key, "left_semi") for df in (anchors, events)
    )
    counts = union_all(
        _count_by_joining(
            anchors.join(hot_keys, key, "left_anti"), events, key, time_col, duration
        ),
        _count_by_sorting(skewed_anchors, skewed_events, key, time_col, duration),
    )
    return counts.select(*anchors.columns, "following", "first_following")


def _count_by_joining(
    anchors: DataFrame, events: DataFrame, key: str, time_col: str, duration: timedelta
) -> DataFrame:
    pairs = salted_join(
        events.select(key, F.col(time_col).alias("_at")), anchors, [key]
    )
    matched = pairs.filter(
        F.col("_at").between(F.col(time_col), F.col(time_col) + F.lit(duration))
    )
    per_anchor = union_all(anchors, matched).groupBy(*anchors.columns)
    return per_anchor.agg(
        F.count("_at").alias("following"), F.min("_at").alias("first_following")
    )


def _count_by_sorting(
    anchors: DataFrame, events: DataFrame, key: str, time_col: str, duration: timedelta
) -> DataFrame:
    end_marker, event_marker, start_marker = 0, 1, 2
    endpoints = F.array(
        F.struct(
            (F.col(time_col) + F.lit(duration)).alias(time_col),
            F.lit(end_marker).alias("_mark"),
        ),
        F.struct(F.col(time_col), F.lit(start_marker).alias("_mark")),
    )
    timeline = union_all(
        anchors.select(
            key, F.struct(*anchors.columns).alias("_anchor"), F.inline(endpoints)
        ),
        events.select(key, time_col).withColumns(
            {
                "_mark": F.lit(event_marker),
                "_one": F.lit(1),
                "_event": F.struct(key, time_col),
            }
        ),
    )
    # Sweeping in reverse time order, an anchor's count is the change in the running count between its endpoints.
    reverse_order = [F.desc(key), F.desc(time_col), "_mark"]
    cumulative = with_running_aggregates(
        timeline,
        reverse_order,
        _passed=running_sum("_one"),
        _next=running_min("_event"),
    )
    counts = (
        cumulative.filter(F.col("_mark") != event_marker)
        .groupBy("_anchor")
        .agg(
            (F.max("_passed") - F.min("_passed")).alias("following"),
            F.min("_next").alias("_next"),
        )
    )
    first_event_time = F.when(F.col("following") > 0, F.col("_next")[time_col])
    return counts.select(
        "_anchor.*", "following", first_event_time.alias("first_following")
    )


def find_overlapping_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals for a key once, as the structs ``earlier`` and ``later``.

    The end is exclusive, and a null end is unbounded; empty intervals overlap nothing. Input rows must
    be distinct. With intervals numbered by key and start, each one's later overlaps are the consecutive
    numbers after its own, up to the last that starts before its end, so no other pairs are generated.
    """
    non_empty = intervals.filter(
        F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col))
    )
    endpoints = F.array(
        F.struct(F.col(start_col).alias("_at"), F.lit(1).alias("_opens")),
        F.struct(F.col(end_col).alias("_at"), F.lit(0).alias("_opens")),
    )
    timeline = non_empty.select(
        key, F.struct(*intervals.columns).alias("_span"), F.inline(endpoints)
    )
    cumulative = with_running_aggregates(
        timeline,
        [key, F.asc_nulls_last("_at"), "_opens"],
        _opened=running_sum("_opens"),
    )
    numbered = materialize(
        cumulative.groupBy("_span").agg(
            F.min("_opened").alias("_own"), F.max("_opened").alias("_last")
        )
    )
    exploded = explode_range(numbered, F.col("_own") + 1, F.col("_last"), "_partner")
    earlier = exploded.select("_partner", F.col("_span").alias("earlier"))
    later = numbered.select(
        F.col("_own").alias("_partner"), F.col("_span").alias("later")
    )
    return earlier.join(later, "_partner").drop("_partner")


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` through ``last``. Empty ranges yield no rows.

    Long ranges are split into blocks and repartitioned so that no single task has to explode a whole range.
    """
    block_starts = F.explode(F.sequence(first, last, F.lit(_NUMBERS_PER_BLOCK)))
    blocks = repartition_for_fanout(
        df.filter(first <= last).withColumn("_block", block_starts), first, "_block"
    )
    block_end = F.least(F.col("_block") + (_NUMBERS_PER_BLOCK - 1), last)
    return blocks.withColumn(
        output_col, F.explode(F.sequence("_block", block_end))
    ).drop("_block")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals (``first_ts`` to ``last_ts``) that are at most ``max_gap`` apart.

    The output has the same schema as the input, so stored results can be merged with new intervals later.
    Intervals that start in the same time bucket of length ``max_gap`` always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, regardless of key skew.
    """
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    time_bucket = F.window(
        "first_ts", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    pre_aggregated = intervals.groupBy(*keys, time_bucket).agg(*aggregates)

    window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = pre_aggregated.withColumn(
        "_break", F.col("first_ts") > previous_max_end + F.lit(max_gap)
    )
    with_group_ids = with_gap_flags.withColumn(
        "_run", F.count_if("_break").over(window)
    )
    return with_group_ids.groupBy(*keys, "_run").agg(*aggregates).drop("_run")
