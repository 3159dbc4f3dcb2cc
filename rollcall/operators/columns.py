"""Helpers for selecting and renaming columns and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(
        *(quoted_col(old).alias(new) for old, new in column_mapping.items())
    )


def rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so one column's new name can be another's old name.

    ``withColumnsRenamed`` applies renames sequentially and would rename such a column twice.
    """
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like ``union_all``, but record each DataFrame's name in ``tag_col``."""
    return union_all(
        *(df.withColumn(tag_col, F.lit(name)) for name, df in dfs_by_name.items())
    )
