"""Helpers for building small test inputs and comparing Spark results with reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from configparser import ConfigParser
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.sources.schemas import DATE, SCHEMAS, TIME

at = datetime.fromisoformat
day = date.fromisoformat


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def posts(columns: str, *rows: Sequence) -> list[dict]:
    """Build album-creation log events from the same arguments as ``make_records``."""
    return [
        {"event_id": n, "menu": "album", "action": "create"} | row
        for n, row in enumerate(make_records(columns, *rows))
    ]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Dates and timestamps may be ISO strings; omitted columns are null."""
    schema = SCHEMAS[table_name]
    parsers = {TIME: at, DATE: day}

    def parse_value(name: str, value: object) -> object:
        parse = parsers.get(schema[name].dataType)
        return parse(value) if parse and isinstance(value, str) else value

    parsed_rows = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(schema))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*SCHEMAS, *tables}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for unordered comparison, rounding doubles to ten significant digits."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in local_rows
    )


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def result_shapes(folder: Path) -> dict[str, dict[str, str]]:
    """Load the expected schema (``columns``) and unique key (``key``) of each result, keyed by name."""
    config = ConfigParser()
    config.read_string((folder / "result_shapes.ini").read_text(encoding="utf-8"))
    return {name: dict(config[name]) for name in config.sections()}


def assert_has_shape(
    result_df: DataFrame, rows: Iterable[Sequence], contract: Mapping[str, str]
) -> None:
    assert ", ".join(map(" ".join, result_df.dtypes)) == contract["columns"]
    if "key" in contract:
        key_indices = [
            result_df.columns.index(name) for name in contract["key"].split(", ")
        ]
        key_counts = Counter(tuple(row[index] for index in key_indices) for row in rows)
        assert [key for key, count in key_counts.items() if count > 1] == []


def assert_matches_sql(
    result_df: DataFrame,
    sql: str,
    folder: str,
    contract: Mapping[str, str] | None = None,
) -> None:
    columns, rows = run_sql(sql, folder)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"only in Spark: {extra[:3]}; only in SQL: {missing[:3]}"
    if contract:
        assert_has_shape(result_df, actual.elements(), contract)


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch, file_format: str) -> dict[str, str]:
    """Capture the physical plan of each subsequent write in ``file_format``, keyed by output path."""
    plans = {}
    original_write = getattr(DataFrameWriter, file_format)

    def capture_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        plans[path] = physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, file_format, capture_and_write)
    return plans
