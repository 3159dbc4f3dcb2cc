"""Tests for log retention and the deleted-account purge, with hand-computed expected results."""

from contextlib import suppress

import pytest

from rollcall.jobs.log_ingest import ingest_log
from rollcall.jobs.purge import deleted_account_purge
from rollcall.jobs.retention import LogArchive
from rollcall.settings import DEFAULTS
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sources.log_files import LogFolders
from rollcall.sources.tables import Tables
from tests.support import (
    to_multiset,
    day,
    get_file_mtimes,
    make_records,
    make_table_df,
    write_tables,
)


def test_expiry_recovers_from_failure_is_idempotent_and_includes_late_rows(
    spark, tmp_path, monkeypatch
):
    def make_posts_df(*log_dates):
        rows = make_records(
            "event_id log_date menu action center",
            *((1, date, "album", "create", 7) for date in log_dates)
        )
        return make_table_df(spark, "activity_log", rows)

    def open_archive():
        return LogArchive(spark, str(tmp_path))

    def simulate_failure(*_):
        raise OSError("stopped")

    expired_date = day("2023-11-30")
    retained_date = day("2023-12-01")
    for batch_id in ("a", "b"):
        open_archive().log.append(batch_id, make_posts_df(expired_date, retained_date))
    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(HadoopDirectory, "add_record", simulate_failure)
        open_archive().expire(DEFAULTS)
    assert to_multiset(open_archive().inventory(DEFAULTS)) == to_multiset(
        [(expired_date, "raw", 2, 2, 2, 1), (retained_date, "raw", 2, 2, 2, 1)]
    )

    open_archive().expire(DEFAULTS)
    assert len(open_archive().log.read().inputFiles()) == 1
    mtimes_before = get_file_mtimes(tmp_path)
    open_archive().expire(DEFAULTS)
    assert get_file_mtimes(tmp_path) == mtimes_before

    open_archive().log.append("late", make_posts_df(expired_date))
    open_archive().expire(DEFAULTS)
    assert to_multiset(open_archive().inventory(DEFAULTS)) == to_multiset(
        [(expired_date, "summary", 1, 3, 3, 1), (retained_date, "raw", 2, 2, 2, 1)]
    )


def test_reingesting_expired_day_does_not_double_count(spark, tmp_path):
    (tmp_path / "log-2023.11.30").mkdir()
    (tmp_path / "log-2023.11.30" / "0.json").write_text(
        '{"menu": "album", "action": "create", "center": 7}'
    )
    archive = LogArchive(spark, str(tmp_path))
    for _ in range(2):
        ingest_log(spark, LogFolders(str(tmp_path)), str(tmp_path))
        archive.expire(DEFAULTS)
    assert archive.inventory(DEFAULTS).collect() == [
        (day("2023-11-30"), "summary", 1, 1, 1, 1)
    ]


def test_purge_cascades_to_children_and_workspaces_without_modifying_input(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "input",
        users_user=[{"id": 1}],
        families_child=make_records("id user_id", (1, 1), (2, 9), (3, None)),
        enrollments_enrollment=make_records(
            "id child_id", (1, 1), (2, 2), (3, 3), (4, 99)
        ),
        workspace=make_records("workspace_id user_pk", (1, 1), (2, 1), (2, 9)),
        activity_log=make_records(
            "event_id user_id message",
            (1, 1, "stays"),
            *[(2, 9, "goes")] * 2,
            (3, None, "")
        ),
    )
    mtimes_before = get_file_mtimes(tmp_path / "input")
    summary_df = deleted_account_purge(spark, source, str(tmp_path / "clean")).filter(
        "removed + blanked > 0"
    )

    assert {
        row.table_name: (row.removed, row.blanked, row.row_count)
        for row in summary_df.collect()
    } == {
        "families_child": (1, 0, 2),
        "enrollments_enrollment": (1, 0, 3),
        "workspace": (2, 0, 1),
        "activity_log": (0, 2, 4),
    }
    log_df = Tables(spark, tmp_path / "clean").log
    assert to_multiset(log_df.select("user_id", "message")) == to_multiset(
        [(1, "stays"), (None, None), (None, None), (None, "")]
    )
    with pytest.raises(ValueError, match="its own input"):
        deleted_account_purge(spark, source, source)
    assert get_file_mtimes(tmp_path / "input") == mtimes_before
