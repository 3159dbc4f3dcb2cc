"""Aggregate counts by category and convert them between long and wide formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this supports predicate pushdown to the Parquet and JDBC readers.
    """
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per key, excluding rows with a null in any key column."""
    return filter_not_null(df, *keys).groupBy(*keys).agg(F.count("*").alias(count_col))


def sum_by(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def column_sum(staged_df: DataFrame, column: str) -> float:
    """Return the sum of one column of a materialized DataFrame.

    An ``Observation`` could collect this during the write, but in Spark 4.1 a session that has used one can no
    longer send fitted ML models to its executors.
    """
    return staged_df.agg(F.sum(column)).first()[0]


def get_pivot_categories(
    counts: DataFrame, category_col: str, order_by: Sequence[Column | str]
) -> list[str]:
    """Collect the categories in ``counts``, sorted by ``order_by``, for use as pivot column names.

    Like Spark's own pivot, this raises if there are more than ``spark.sql.pivotMaxValues`` categories.
    """
    max_values = int(counts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    category_rows = counts.orderBy(*order_by).select(category_col).take(max_values + 1)
    if len(category_rows) > max_values:
        raise ValueError(
            f"{category_col} has over {max_values} values; raise spark.sql.pivotMaxValues"
        )
    return [row[0] for row in category_rows]


def pivot_counts(
    counts: DataFrame, category_col: str, value_col: str, names: Sequence[str]
) -> DataFrame:
    """Pivot counts into exactly one row with a column per name, filling missing categories with 0."""
    # There is one input row per category, so coalesce to one partition and avoid the pivot's two shuffles.
    pivoted = _rename_columns_by_position(
        counts.coalesce(1).groupBy().pivot(category_col, list(names)).sum(value_col)
    )
    return pivoted.fillna(0).toDF(*names)


def wide_row_to_map(wide_df: DataFrame) -> DataFrame:
    """Convert a wide row of counts to a single ``cells`` column that maps name to count, in column order."""
    positional_df = _rename_columns_by_position(wide_df)
    names = F.lit(wide_df.columns).cast("array<string>")
    counts = F.array(*positional_df.columns).cast("array<bigint>")
    return positional_df.select(F.map_from_arrays(names, counts).alias("cells"))


def unpivot_counts(wide_df: DataFrame, category_col: str, value_col: str) -> DataFrame:
    """Unpivot a wide row of counts into one row per column, with the column's 1-based ``position``."""
    cells = wide_row_to_map(wide_df).select(
        F.posexplode("cells").alias("offset", category_col, value_col)
    )
    return cells.select(
        category_col, value_col, (F.col("offset") + 1).alias("position")
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, since Spark cannot resolve data-derived names that are empty or differ only in case."""
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))
