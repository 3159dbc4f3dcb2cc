"""Tests for streaming jobs across micro-batches: late events, duplicates, failures and restarts."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.streaming.active_centers import Leaderboard
from rollcall.streaming.log_landing import LogLanding
from rollcall.streaming.menus import MenuWindows
from rollcall.streaming.reads import PostReads
from rollcall.streaming.sessions import UserSessions
from rollcall.streaming.silences import CenterSilences
from tests.support import make_arrow_table, at, to_multiset, get_file_mtimes

POST = {
    "log_date": "2024-01-15",
    "menu": "album",
    "action": "create",
    "center": 1,
    "user_id": 1,
    "post_id": 1,
}


def event(event_id, ts="2024-01-15 10:00", **fields):
    return POST | {"event_id": event_id, "ts": ts} | fields


class StreamHarness:
    """Manage a stream's input and target directories. Each run creates a new stream that recovers from the target."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.target = folder / "target"
        self.inbox.mkdir()
        self._numbers = count()

    def arrive(self, *events):
        pq.write_table(
            make_arrow_table("activity_log", events),
            self.inbox / f"{next(self._numbers)}.parquet",
        )

    def run(self, job, *events, **options):
        if events:
            self.arrive(*events)
        stream = job(self.spark, str(self.target), **options)
        stream.catch_up(str(self.inbox))
        return sorted(stream.result().collect())


@pytest.fixture
def live(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_landing_resumes_from_checkpoint_and_writes_nothing_without_new_input(
    spark, live
):
    live.arrive(event(1), event(2))
    live.arrive(event(2), event(3, ts=None))
    initial_stream = LogLanding(spark, str(live.target))
    initial_stream.step(str(live.inbox), files_per_increment=1)
    assert initial_stream.result().count() == 2

    assert [row.event_id for row in live.run(LogLanding)] == [1, 2, 3]

    mtimes_before = get_file_mtimes(live.target)
    live.run(LogLanding)
    LogLanding(spark, str(live.target)).step(str(live.inbox), files_per_increment=1)
    assert get_file_mtimes(live.target) == mtimes_before


@pytest.mark.parametrize(
    ("job", "counted"), [(Leaderboard, "doc_count"), (MenuWindows, "event_count")]
)
def test_replaying_uncommitted_micro_batch_is_idempotent(live, job, counted):
    class FailingJob(job):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        live.run(FailingJob, event(1), event(2))
    assert {row[counted] for row in live.run(job, event(3))} == {3}


def test_leaderboard_evicts_center_overtaken_by_unranked_center(live, monkeypatch):
    monkeypatch.setattr(Leaderboard, "places", 2)
    initial_rows = live.run(
        Leaderboard,
        *(event(n, center=center) for n, center in enumerate([1, 1, 2, 2, 3])),
    )
    assert [row[1:] for row in initial_rows] == [(1, 2, 1), (2, 2, 2)]
    updated_rows = live.run(Leaderboard, event(5, center=3), event(5, center=3))
    assert [row[1:] for row in updated_rows] == [(1, 2, 2), (3, 3, 1)]


def test_late_event_merges_sessions_across_midnight(live):
    assert (
        len(
            live.run(
                UserSessions, event(1, "2024-01-14 23:40"), event(2, "2024-01-15 00:40")
            )
        )
        == 2
    )
    merged_sessions = live.run(
        UserSessions,
        event(3, "2024-01-15 00:10", action=None),
        event(1, "2024-01-14 23:40"),
    )
    assert merged_sessions == [
        (1, at("2024-01-14 23:40"), at("2024-01-15 00:40"), 3, 2)
    ]


def test_post_reads_are_counted_regardless_of_arrival_order(live):
    early_read = event(2, "2024-01-15 10:00", action="read", center=None)
    assert live.run(PostReads, early_read) == []
    assert [row[4:] for row in live.run(PostReads, event(1, "2024-01-14 10:00"))] == [
        (1, at("2024-01-15 10:00"))
    ]

    later_reads = [
        early_read,
        event(3, "2024-01-15 09:00", action="read"),
        event(4, "2024-01-15 10:00:01", action="read"),
    ]
    assert [row[4:] for row in live.run(PostReads, *later_reads)] == [
        (2, at("2024-01-15 09:00"))
    ]


def test_late_posts_shorten_or_retract_inactivity_alerts(live):
    alerts = live.run(
        CenterSilences,
        event(1, "2024-01-01"),
        event(2, "2024-01-20"),
        event(3, "2024-01-02", center=2),
    )
    assert to_multiset(alerts) == to_multiset(
        [(1, at("2024-01-01"), at("2024-01-20")), (2, at("2024-01-02"), None)]
    )

    alerts = live.run(
        CenterSilences, event(4, "2024-01-08"), event(5, "2024-01-20", center=2)
    )
    assert alerts == [
        (1, at("2024-01-08"), at("2024-01-20")),
        (2, at("2024-01-02"), at("2024-01-20")),
    ]

    assert [
        alert.center_id for alert in live.run(CenterSilences, event(6, "2024-01-14"))
    ] == [2]


def test_new_post_rewrites_alerts_only_for_its_center_and_newly_inactive_centers(
    spark, live
):
    old_events = [
        event(center, "2023-12-01", center=center) for center in range(10, 30)
    ]
    live.run(
        CenterSilences,
        *old_events,
        event(1, "2024-01-01"),
        event(2, "2024-01-06", center=2),
    )
    assert len(live.run(CenterSilences, event(3, "2024-01-09", center=3))) == 21
    written_df = CenterSilences(spark, str(live.target)).alerts.versions.written_by("1")
    assert {row.center_id for row in written_df.collect()} == {1, 3}


def test_new_event_rewrites_sessions_only_for_affected_user_and_day(spark, live):
    live.run(UserSessions, *(event(user, user_id=user) for user in range(20)))
    assert len(live.run(UserSessions, event(20, "2024-01-15 10:05", user_id=7))) == 20
    written_df = UserSessions(spark, str(live.target)).parts.versions.written_by("1")
    assert written_df.select("user_id", "event_count").collect() == [(7, 2)]
