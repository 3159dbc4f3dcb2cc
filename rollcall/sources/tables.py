"""Schema-validated access to the input tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from rollcall.runtime import run_concurrently
from rollcall.sources.schemas import SCHEMAS, enforce_schema

# A directory containing ``<table>.parquet`` for each table, or a mapping of table names to DataFrames.
Source = str | PathLike | Mapping[str, DataFrame]


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class Tables(Mapping[str, DataFrame]):
    """The input tables for one run. Each is loaded and validated against its schema on first access.

    A table may be a single file or a directory. Partition the log by ``log_date`` so that daily
    reports read only the partition they need.
    """

    centers = _table_property("centers_center")
    users = _table_property("users_user")
    admins = _table_property("centers_admin")
    employments = _table_property("employments_employment")
    children = _table_property("families_child")
    enrollments = _table_property("enrollments_enrollment")
    devices = _table_property("push_device")
    log = _table_property("activity_log")
    order_lines = _table_property("order_item")
    orders = _table_property("order_table")
    refunds = _table_property("refund")
    workspaces = _table_property("workspace")

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def open(self, *names: str) -> None:
        """Load several tables concurrently. Each requires a file listing and a small Spark job."""
        run_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )

    def replacing(self, **tables: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        updated = Tables(self.spark, self._source)
        updated._opened = self._opened | {
            name: enforce_schema(df, name) for name, df in tables.items()
        }
        return updated

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = enforce_schema(self._read(name), name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def _read(self, name: str) -> DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[name]
        return self.spark.read.parquet(f"{self._source}/{name}.parquet")
