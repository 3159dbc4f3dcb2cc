"""Tests for the snapshots and tables that jobs write to their target directory."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.jobs import landing, monthly
from rollcall.settings import DEFAULTS
from rollcall.shop import extracts
from rollcall.sinks.documents import to_documents
from rollcall.sinks.snapshots import SnapshotStore
from rollcall.sinks.tables import table_path, write_table
from rollcall.sources.schemas import SchemaMismatchError
from rollcall.sources.tables import Tables
from tests.support import day, get_file_mtimes, make_records, write_tables
from tests.tiny_service import TINY_SERVICE


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("service"), **TINY_SERVICE)
    )


def read_snapshot_documents(spark, snapshot_path: Path) -> list[dict]:
    data_dir = Path(
        SnapshotStore(spark, snapshot_path.parent).path_of(snapshot_path.name)
    )
    documents = [
        json.loads(line)
        for part in data_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    return sorted(documents, key=lambda document: document["_id"])


def make_documents(spark, name, count):
    return to_documents(spark.range(count), name, F.col("id"))


def test_reports_are_written_as_json_documents_under_dated_names(
    spark, tables, tmp_path
):
    monthly.publish_reports(tables, SnapshotStore(spark, tmp_path), DEFAULTS)

    assert {path.name for path in tmp_path.iterdir()} == {
        f"{report}-2024.01.15" for report in monthly.REPORTS
    }
    assert read_snapshot_documents(spark, tmp_path / "active_center-2024.01.15") == [
        {
            "_index": "active_center-2024.01.15",
            "_id": 0,
            "_source": {"daycare": 1, "not_kr": 1},
        }
    ]
    assert [
        document["_source"]
        for document in read_snapshot_documents(
            spark, tmp_path / "device_ver-2024.01.15"
        )
    ] == [
        {"os": "ios", "version": "17", "count": 2},
        {"os": "android", "version": "14", "count": 1},
        {"os": "android", "version": "14", "count": 1},
    ]


def test_resumed_run_writes_only_missing_snapshots(spark, tables, tmp_path):
    class FailingStore(SnapshotStore):
        def write(self, name, documents):
            version = super().write(name, documents)
            if name.startswith("active_center"):
                raise OSError("stopped")
            return version

    with pytest.raises(OSError, match="stopped"):
        monthly.publish_reports(tables, FailingStore(spark, tmp_path), DEFAULTS)
    store = SnapshotStore(spark, tmp_path)
    assert store.names() == ["center_count-2024.01.15", "user_count-2024.01.15"]
    mtimes_before = get_file_mtimes(tmp_path / "user_count-2024.01.15")

    assert (
        monthly.publish_reports(tables, store, DEFAULTS, resume=True)
        == monthly.snapshot_names(DEFAULTS)[2:]
    )
    assert get_file_mtimes(tmp_path / "user_count-2024.01.15") == mtimes_before
    assert monthly.publish_reports(tables, store, DEFAULTS, resume=True) == []


@pytest.mark.parametrize("job", [monthly.monthly_report, landing.service_extract])
@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("os"), "os is missing"),
        (lambda df: df.withColumn("id", F.col("id").cast("string")), "id is string"),
    ],
)
def test_schema_mismatch_fails_job_before_any_write(
    spark, tables, tmp_path, job, damage, message
):
    with pytest.raises(SchemaMismatchError, match=message):
        job(
            spark,
            {**tables, "push_device": damage(tables.devices)},
            target=str(tmp_path),
        )
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize("remaining", [2, 0])
def test_republishing_overwrites_snapshot_and_preserves_other_dates(
    spark, tmp_path, remaining
):
    store = SnapshotStore(spark, tmp_path)
    for name in ("n-2024.01.15", "n-2024.01.16"):
        store.publish(name, make_documents(spark, name, 5))
    other_date_mtimes = get_file_mtimes(tmp_path / "n-2024.01.15")

    store.publish("n-2024.01.16", make_documents(spark, "n-2024.01.16", remaining))

    assert len(read_snapshot_documents(spark, tmp_path / "n-2024.01.16")) == remaining
    assert get_file_mtimes(tmp_path / "n-2024.01.15") == other_date_mtimes
    assert store.names() == ["n-2024.01.15", "n-2024.01.16"]


def test_failed_write_raises_and_is_not_visible_to_readers(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    failing_df = make_documents(spark, "n", 100).filter(
        F.assert_true(F.col("_id") < 99, "out of space").isNull()
    )
    with pytest.raises(Exception, match="out of space"):
        store.publish("n", failing_df)
    assert store.read().collect() == []
    with pytest.raises(FileNotFoundError):
        store.read(["n"])

    store.publish("n", make_documents(spark, "n", 3), run_id="good")
    with pytest.raises(Exception, match="out of space"):
        store.publish("n", failing_df, run_id="bad")
    assert (store.read(["n"]).count(), store.written_by("n")) == (3, "good")

    previous_path = store.path_of("n")
    store.publish("n", make_documents(spark, "n", 1))
    assert (
        previous_path in store.unused_folders()
        and store.path_of("n") not in store.unused_folders()
    )


def test_failed_query_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "n")
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "source went away").isNull()
    )
    with pytest.raises(Exception, match="source went away"):
        write_table(failing_df, str(tmp_path), "n")
    assert sorted(pq.read_table(tmp_path / "n")["id"].to_pylist()) == [0, 1, 2]


def test_publish_warns_when_limit_truncates_active_centers(spark, tables, tmp_path):
    with pytest.warns(
        UserWarning, match="4 centers posted on 2024-01-15, but only the busiest 3"
    ):
        monthly.publish_reports(
            tables,
            SnapshotStore(spark, tmp_path),
            replace(DEFAULTS, active_center_limit=3),
        )


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "*"])
def test_table_path_rejects_names_that_escape_table_directory(name):
    with pytest.raises(ValueError, match="Not a table name"):
        table_path("target", name)


def test_rerunning_service_extract_overwrites_output(spark, tables, tmp_path):
    landing.service_extract(spark, tables, str(tmp_path))
    reduced_tables = {**tables, "push_device": tables.devices.limit(2)}
    manifest_df = landing.service_extract(spark, reduced_tables, str(tmp_path)).select(
        "extract_name", "row_count"
    )
    assert (
        dict(manifest_df.collect())["devices"]
        == pq.read_table(tmp_path / "devices").num_rows
        == 2
    )


def test_backfill_overwrites_reprocessed_dates_and_preserves_older_dates(
    spark, tables, tmp_path
):
    target = str(tmp_path / "target")
    landing.active_center_backfill(spark, tables, target=target)
    corrected_events = make_records(
        "event_id log_date menu action center", (1, "2024-01-15", "album", "create", 6)
    )
    source = write_tables(
        tmp_path / "input", **TINY_SERVICE | {"activity_log": corrected_events}
    )

    history_df = landing.active_center_backfill(spark, source, target=target)
    assert sorted(history_df.collect()) == [
        (day("2024-01-14"), 0, 1, 0, 0, 0),
        (day("2024-01-15"), 0, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("job", "table", "headers"),
    [
        (
            extracts.order_item_extract,
            "order_items",
            {"배송 상태", "Invoice Date", "Shipping Name", "revenue"},
        ),
        (extracts.refund_extract, "refunds", {"Status"}),
        (
            extracts.workspace_info_extract,
            "workspace_info",
            {"책장 기간", "알림장 개수(가정에서)", "user_id"},
        ),
    ],
)
def test_shop_extracts_keep_column_names_expected_downstream(
    spark, small, tmp_path, job, table, headers
):
    job(spark, small, target=str(tmp_path))
    assert headers <= set(pq.read_table(tmp_path / table).column_names)
