"""Select and rank rows within groups without shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets each group is split into for the partial top-N ranking.
_PARTIAL_RANK_BUCKETS = 256


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key, projected to ``columns`` if given.

    Tied rows should be identical. This is an aggregation, so each task shuffles at most one row per key.
    """
    return _select_row_per_group(rows, keys, order, columns or rows.columns, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. See ``first_per_key``."""
    return _select_row_per_group(rows, keys, order, rows.columns, F.max_by)


def _select_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*").select(*columns)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``position``.

    Rows are first ranked within hash buckets, and only each bucket's top rows enter the final
    ranking, which bounds its input regardless of group size. The result is exact.
    """

    def take_top_n(df: DataFrame, *partition_by: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order)
        )
        return df.withColumn("position", position).filter(F.col("position") <= limit)

    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(_PARTIAL_RANK_BUCKETS))
    return take_top_n(take_top_n(rows, *keys, bucket), *keys)


def with_rank(
    rows: DataFrame, group_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a higher score.

    Only the distinct scores of a group are sorted, not its rows. Null group keys form one group;
    ``score_col`` must not contain nulls.
    """
    score_counts = rows.groupBy(
        F.col(group_col).alias("_group"), F.col(score_col).alias("_score")
    ).count()
    running_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy(F.desc("_score"))
    )
    ranks = score_counts.select(
        "_group", "_score", (running_count - F.col("count") + 1).alias(output_col)
    )
    join_condition = F.col(group_col).eqNullSafe(F.col("_group")) & (
        F.col(score_col) == F.col("_score")
    )
    return rows.join(ranks, join_condition).drop("_group", "_score")
