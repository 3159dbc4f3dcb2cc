"""Test that batch writes are atomic and idempotent, and that merges rewrite only affected data."""

import pytest

from rollcall.jobs.merges import CurrentDrafts, DailyPosts
from rollcall.operators.counting import sum_by
from rollcall.sinks import batch_table
from rollcall.sinks.batch_table import PartitionedBatchTable
from rollcall.sinks.folders import HadoopDirectory
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sources.schemas import LONG, struct_of
from tests.support import (
    at,
    to_multiset,
    day,
    get_file_mtimes,
    make_records,
    make_table_df,
)

SCHEMA = struct_of(part=LONG, n=LONG)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: PartitionedBatchTable(spark, str(tmp_path), SCHEMA, "part")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def add_up(counts):
    return sum_by(counts, ["part"])


def test_merge_rewrites_only_affected_partitions(open_table, rows):
    table = open_table()
    table.merge("first", rows((1, 10), (-2, 20)), add_up)
    table.merge("second", rows((-2, 1), (3, 30)), add_up)

    assert to_multiset(table.read()) == to_multiset([(1, 10), (-2, 21), (3, 30)])
    assert to_multiset(table.written_by("second")) == to_multiset([(-2, 21), (3, 30)])
    assert [folder.rsplit("/", 1)[1] for folder in table.unused_folders()] == [
        "part=-2"
    ]


def test_batch_replay_modifies_no_files_after_reopening_table(
    open_table, rows, tmp_path
):
    open_table().merge("first", rows((1, 10)), add_up)
    mtimes_before = get_file_mtimes(tmp_path)
    open_table().merge("first", rows((1, 10)), add_up)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_batch_is_not_visible_and_can_be_retried(
    open_table, rows, monkeypatch
):
    open_table().merge("first", rows((1, 10)), add_up)

    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopDirectory, "add_record", fail_commit)
        open_table().merge("second", rows((1, 1), (2, 2)), add_up)
    assert to_multiset(open_table().read()) == to_multiset([(1, 10)])

    open_table().merge("second", rows((1, 1), (2, 2)), add_up)
    assert to_multiset(open_table().read()) == to_multiset([(1, 11), (2, 2)])


def test_rejects_null_partition_values(open_table, rows):
    with pytest.raises(ValueError, match="part is null"):
        open_table().append_unseen("first", rows((None, 1)), "n")


def test_replace_with_empty_batch_clears_partition(open_table, rows):
    table = open_table()
    table.append("first", rows((1, 10), (2, 20)))
    table.replace("second", rows(), ["2"])
    assert to_multiset(table.read()) == to_multiset([(1, 10)])


def test_append_unseen_returns_same_rows_on_replay(open_table, rows):
    table = open_table()
    table.append_unseen("first", rows((1, 1), (1, 1)), "n")
    for _ in range(2):
        assert to_multiset(
            table.append_unseen("second", rows((1, 1), (1, 2), (2, 1)), "n")
        ) == to_multiset([(1, 2), (2, 1)])
    assert to_multiset(table.read()) == to_multiset([(1, 1), (1, 2), (2, 1)])


def test_compaction_limits_directory_count_and_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "_WRITES_PER_TIER", 2)
    schema = struct_of(key=LONG, part=LONG, n=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, "part", "key")
    initial_df = spark.createDataFrame([(1, 0, 0), (2, 0, 0), (3, 0, 0)], schema)
    table.put("0", initial_df)
    table.put("1", initial_df.limit(0), cleared=initial_df.filter("key = 3"))
    for n in range(2, 5):
        table.put(str(n), spark.createDataFrame([(1, 0, n), (1, 0, -n)], schema))

    assert to_multiset(table.read()) == to_multiset([(1, 0, 4), (1, 0, -4), (2, 0, 0)])
    assert len(table.versions.writes()["0"]) == 2
    assert table.versions.read().filter("key = 1").count() == 4


def test_merges_late_posts_by_event_date_and_rejects_already_merged_log_date(
    spark, tmp_path
):
    def make_log_df(log_date, *events):
        post_fields = {
            "log_date": log_date,
            "menu": "album",
            "action": "create",
            "center": 1,
        }
        return make_table_df(
            spark,
            "activity_log",
            [row | post_fields for row in make_records("event_id ts", *events)],
        )

    daily_posts = DailyPosts(spark, str(tmp_path))
    daily_posts.merge(
        "monday",
        make_log_df(
            "2024-01-01", (1, "2024-01-01 10:00"), (1, "2024-01-01 10:00"), (2, None)
        ),
    )
    daily_posts.merge("friday", make_log_df("2024-01-05", (3, "2024-01-01 08:00")))
    with pytest.raises(ValueError, match="already merged as batch 'friday'"):
        DailyPosts(spark, str(tmp_path)).merge(
            "again", make_log_df("2024-01-05", (3, "2024-01-01 08:00"))
        )
    assert daily_posts.read().collect() == [
        (1, day("2024-01-01"), 2, at("2024-01-01 08:00"), at("2024-01-01 10:00"))
    ]


@pytest.fixture
def export(spark):
    return lambda *states: make_table_df(
        spark, "workspace", make_records("workspace_id modified_at status", *states)
    )


def test_stale_export_with_new_batch_id_does_not_overwrite_newer_state(
    spark, export, tmp_path
):
    drafts = CurrentDrafts(spark, str(tmp_path))
    drafts.merge("new", export((1, "2024-01-02", None)))
    drafts.merge(
        "old", export((1, "2024-01-01", "editing"), (2, "2024-01-01", "ready"))
    )
    assert dict(drafts.read().select("workspace_id", "status").collect()) == {
        1: None,
        2: "ready",
    }
    assert [
        row.workspace_id for row in drafts.table.versions.written_by("old").collect()
    ] == [2]


def test_upsert_writes_only_changed_drafts(spark, export, tmp_path):
    drafts = CurrentDrafts(spark, str(tmp_path))
    drafts.merge(
        "first",
        export((1, "2023-10-05", "a"), (2, "2023-11-05", "b"), (3, "2023-11-06", "c")),
    )
    drafts.merge(
        "second",
        export((2, "2024-01-01", "d"), (2, "2023-12-01", "e"), (1, "2023-10-05", "a")),
    )
    assert to_multiset(drafts.read().select("workspace_id", "status")) == to_multiset(
        [(1, "a"), (2, "d"), (3, "c")]
    )
    assert to_multiset(
        drafts.table.versions.written_by("second").select("workspace_id")
    ) == to_multiset([(2,)])
