"""Join helpers for bounded key sets and skewed keys.

Adaptive query execution splits a skewed partition only when both sides of a join come directly from a
shuffle. A side that was just aggregated by the join key does not, so such joins use ``salted_join``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.runtime import stage

# A million bigint keys make a hash table of a few dozen megabytes.
MAX_BROADCAST_KEYS = 1_000_000

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_FIELD = 24

ROWS_PER_SALT = 20_000
_MAX_SALTS = 4096

# Any key ranked below this cutoff by frequency accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int | None
) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` occurs in ``keys_df``.

    ``max_keys`` is an upper bound on the row count of ``keys_df``, if known. When it is small
    enough, the keys are broadcast to avoid shuffling ``df``.
    """
    keys = keys_df.select(key)
    if max_keys is not None and max_keys <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, key, "left_semi")


def repartition_for_fanout(df: DataFrame, *partition_by: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of an operation that multiplies rows.

    Otherwise Spark sizes partitions by the small input and runs the fan-out in a single task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting the hot keys of ``left`` to reduce skew.

    A hot key gets one salt per ``rows_per_salt`` left rows, and only the right rows of hot keys are
    replicated. The salt is a hash of the row and its partition id, so duplicate rows are also
    spread out, while a retried task still assigns the same salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated right rows")
    hot_keys = find_hot_keys(left, keys, rows_per_salt)
    return (
        _add_salt(left, keys, hot_keys)
        .join(_replicate_per_salt(right, keys, hot_keys), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a flat-schema lookup table that is usually small but has no size bound.

    The table is staged and its size estimated. Up to ``MAX_BROADCAST_BYTES`` it is broadcast; larger
    tables fall back to a salted shuffle join. Both strategies return the same result.
    """
    staged = stage(lookup)
    variable_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in staged.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(variable_lengths, F.lit(_BYTES_PER_FIELD * len(staged.columns)))
    if (staged.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(staged), list(keys), how)
    return salted_join(df, staged, keys, how)


@contextmanager
def repeated_join(
    left: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``left`` to a new right side on each iteration of a loop.

    ``left`` is salted and shuffled once, then cached until the context exits. If an executor is lost,
    Spark recomputes its partitions.
    """
    hot_keys = stage(find_hot_keys(left, keys, rows_per_salt))
    is_skewed = not hot_keys.isEmpty()
    join_keys = [*keys, "_salt"] if is_skewed else list(keys)
    cached_left = (
        repartition_for_fanout(
            _add_salt(left, keys, hot_keys) if is_skewed else left, *join_keys
        )
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # The planner only knows a cache's partitioning once the cache is populated.
        cached_left.count()
        yield lambda right: cached_left.hint("merge").join(
            _replicate_per_salt(right, keys, hot_keys) if is_skewed else right,
            join_keys,
        ).drop("_salt")
    finally:
        cached_left.unpersist()


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys with over ``rows_per_salt`` rows and their salt count as ``_salts``.

    The result is capped so that it is small enough to broadcast.
    """
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_MAX_SALTS))
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )


def _add_salt(left: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*left.columns, F.spark_partition_id())
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_salts", F.lit(1)))
    )
    return left.join(F.broadcast(hot_keys), list(keys), "left").select(
        *left.columns, salt.alias("_salt")
    )


def _replicate_per_salt(
    right: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    return right.join(F.broadcast(hot_keys), list(keys), "left").select(
        *right.columns, salts.alias("_salt")
    )
