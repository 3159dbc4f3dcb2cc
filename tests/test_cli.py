"""Test the CLI in-process using the shared Spark session."""

import json

import pyarrow.parquet as pq
import pytest

from rollcall import catalog
from rollcall.cli import DAILY_LIMIT_REPORTS, RUN_DATE_LIMIT_REPORTS, main
from rollcall.jobs.log_ingest import log_table
from rollcall.jobs.merges import CurrentDrafts
from rollcall.sinks.snapshots import SnapshotStore
from tests.support import make_records, write_tables
from tests.tiny_service import TINY_SERVICE

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def service(tmp_path):
    return write_tables(tmp_path / "input", **TINY_SERVICE)


def rollcall(command):
    main(command.split())


def test_list_prints_report_descriptions(capsys):
    rollcall("list")
    assert (
        "All registered devices by platform and system version."
        in capsys.readouterr().out
    )


def test_publish_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        rollcall("publish --input in --target out")
    assert "--run-date" in capsys.readouterr().err


def test_publish_fails_on_missing_log_directory(service, tmp_path):
    with pytest.raises(SystemExit, match="No log"):
        rollcall(
            f"publish --input {service} --log {tmp_path}/typo --target {tmp_path}/out --run-date 2024-01-15"
        )


def test_run_writes_report_with_given_settings(service, tmp_path):
    rollcall(
        f"run center_count --input {service} --target {tmp_path} --run-date 2024-01-15 --home-country JP"
    )
    assert sorted(pq.read_table(tmp_path / "center_count")["kind"].to_pylist()) == [
        "daycare",
        "not_jp",
    ]


@pytest.mark.parametrize("report", ["top_active_centers", "active_center_history"])
@pytest.mark.parametrize(("limit", "cuts"), [("3", True), ("4", False), ("all", False)])
def test_run_warns_only_when_limit_excludes_centers(
    service, tmp_path, recwarn, report, limit, cuts
):
    rollcall(
        f"run {report} --input {service} --target {tmp_path} --run-date 2024-01-15 --active-centers {limit}"
    )
    messages = [
        str(warning.message)
        for warning in recwarn
        if "count as active" in str(warning.message)
    ]
    assert messages == (
        ["4 centers posted on 2024-01-15, but only the busiest 3 count as active"]
        if cuts
        else []
    )


def test_limited_reports_exist_in_catalog():
    assert RUN_DATE_LIMIT_REPORTS | DAILY_LIMIT_REPORTS <= set(
        catalog.discover_reports()
    )


def test_compare_lists_changed_added_and_removed_counts(service, tmp_path):
    devices = [*TINY_SERVICE["push_device"], {"id": 7, "push_type": "gcm", "os": "14"}]
    updated_input_dir = write_tables(
        tmp_path / "grown", **TINY_SERVICE | {"push_device": devices}
    )
    rollcall(f"publish --input {service} --target {tmp_path}/out --run-date 2024-01-14")
    rollcall(
        f"publish --input {updated_input_dir} --target {tmp_path}/out --run-date 2024-01-15"
    )

    rollcall(
        f"compare 2024-01-14 2024-01-15 --input {tmp_path}/out --target {tmp_path}"
    )

    assert sorted(
        tuple(row.values())
        for row in pq.read_table(tmp_path / "snapshot_changes").to_pylist()
    ) == [
        ("active_center", "daycare", "", "appeared", None, 1, 1),
        ("active_center", "kinder", "", "vanished", 1, None, -1),
        ("active_center", "not_kr", "", "changed", 0, 1, 1),
        ("active_user", "admin", "", "changed", 2, 1, -1),
        ("device_ver", "android", "14", "changed", 2, 3, 1),
    ]


def test_ingests_raw_log_and_publishes_snapshots(spark, service, tmp_path):
    log_dir = tmp_path / "raw" / "events-2024.03.02"
    log_dir.mkdir(parents=True)
    (log_dir / "0.json").write_text(
        json.dumps({"event_id": 1, "menu": "album", "action": "create", "center": 6})
    )

    rollcall(f"load-log --input {tmp_path}/raw --prefix events --target {tmp_path}/log")
    rollcall(
        f"publish --input {service} --log {tmp_path}/log --target {tmp_path}/out --run-date 2024-03-02"
    )

    (document,) = (
        SnapshotStore(spark, f"{tmp_path}/out")
        .read(["active_center-2024.03.02"])
        .collect()
    )
    assert json.loads(document["_source"]) == {"academy": 1, "not_kr": 0}


def test_run_accepts_index_dump_with_only_required_log_fields(service, tmp_path):
    hits = [("15", "a", 6), ("15", "b", "6"), ("15", "c", "none"), ("14", "a", 1)]
    post_fields = {"menu": "album", "action": "create"}
    documents = [
        {
            "_index": f"app-log-2024.01.{day}",
            "_id": doc_id,
            "_source": post_fields | {"center": center},
        }
        for day, doc_id, center in hits
    ]
    dump_path = tmp_path / "dump.json"
    dump_path.write_text("\n".join(map(json.dumps, documents)))

    rollcall(
        f"run top_active_centers --input {service} --log-dump {dump_path} --target {tmp_path} --run-date 2024-01-15"
    )
    top_centers = pq.read_table(tmp_path / "top_active_centers")
    assert top_centers.to_pylist() == [{"center_id": 6, "doc_count": 2, "position": 1}]


def test_log_landing_stream_writes_log_table(spark, service, tmp_path):
    spark.read.parquet(f"{service}/activity_log.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    rollcall(f"stream log-landing --inbox {tmp_path}/inbox --target {tmp_path}/log")
    assert log_table(spark, f"{tmp_path}/log").read().count() == len(
        TINY_SERVICE["activity_log"]
    )


def test_merge_applies_named_batch(spark, tmp_path):
    export_dir = write_tables(
        tmp_path / "export",
        workspace=make_records("workspace_id modified_at", (1, "2024-01-01")),
    )
    rollcall(
        f"merge current-drafts --input {export_dir}/workspace.parquet --batch monday --target {tmp_path}"
    )
    assert CurrentDrafts(spark, str(tmp_path)).table.has("monday")


@pytest.mark.parametrize(("limit", "centers"), [("1", 1), ("all", 4)])
def test_active_center_limit_can_be_set_or_disabled(service, tmp_path, limit, centers):
    options = f"--input {service} --target {tmp_path} --run-date 2024-01-15 --active-centers {limit}"
    rollcall(f"run top_active_centers {options}")
    assert pq.read_table(tmp_path / "top_active_centers").num_rows == centers
