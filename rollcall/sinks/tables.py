"""Write plain Parquet tables, each in its own subdirectory of a target directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from rollcall.runtime import materialize
from rollcall.sinks.folders import HadoopDirectory


def table_path(target: str, name: str) -> str:
    """Return the path of ``name`` under ``target``. Rejects names that resolve to the target or outside it."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"Not a table name: {name!r}")
    return f"{str(target).rstrip('/')}/{name}"


def write_table(df: DataFrame, target: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` with ``df``, and read the table back.

    Spark deletes existing data before computing the new rows. A rerun therefore materializes ``df`` in the shared
    directory first, so a query or source failure leaves the existing table intact. Only the final copy is not atomic.
    """
    path = table_path(target, name)
    if HadoopDirectory(df.sparkSession, target).has(name):
        df = materialize(df)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, target: str, name: str, partition_by: str
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite), and read the table back."""
    path = table_path(target, name)
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
