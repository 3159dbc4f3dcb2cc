"""Helpers for applying Python functions to Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.operators.joins import repartition_for_fanout
from rollcall.runtime import prepare_python_workers


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty batch. It must return a dict of columns: Arrow arrays, NumPy arrays or lists."""
    prepare_python_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, as ``map_batches`` does to each batch. The caller must bound the group size.

    Groups are distributed across all shuffle partitions because their compute cost is high relative to their size.
    """
    prepare_python_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    groups = repartition_for_fanout(df, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
