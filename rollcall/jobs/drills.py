"""Recovery drills that simulate reruns, duplicate batches and late-arriving batches on real input.

Each drill runs in a new directory under the shared working directory and returns its final contents.
Every step relies only on the state persisted there, as a new run would. Run the drills before
deploying the scheduled jobs to a new file system or cluster.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs.indexing import publish_center_posts
from rollcall.jobs.merges import CurrentDrafts, DailyPosts
from rollcall.runtime import new_work_dir
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.snapshots import SnapshotStore
from rollcall.sources.tables import Source, Tables


def snapshot_replace(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish three daily post snapshots, then overwrite the second with fewer rows and the third with none."""
    tables = Tables(spark, source)
    target = new_work_dir(spark, "replace_drill")
    daily_runs = [
        replace(settings, run_date=settings.run_date + timedelta(days=offset))
        for offset in range(3)
    ]
    for run in (
        *daily_runs,
        replace(daily_runs[1], post_menus=("notice",)),
        replace(daily_runs[2], post_menus=()),
    ):
        publish_center_posts(spark, tables, run, target)

    documents = SnapshotStore(spark, target).read()
    parsed_df = documents.withColumn(
        "row", F.from_json("_source", "center_id long, doc_count long")
    )
    return parsed_df.select(F.col("_index").alias("index_name"), "row.*")


def daily_activity_merge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the log in three batches (older, last month, newer), then replay last month's batch."""
    log = Tables(spark, source).log
    batches = _split_by_time_range(
        log, "log_date", settings.cutoff, settings.month_start
    )
    target = new_work_dir(spark, "merge_drill")
    for batch_id in ("early", "middle", "late", "middle"):
        DailyPosts(spark, target, settings).merge(batch_id, batches[batch_id])
    return DailyPosts(spark, target).read()


def workspace_upsert(
    spark: SparkSession,
    source: Source,
    delayed_from: date = date(2023, 7, 1),
    delayed_until: date = date(2023, 11, 1),
) -> DataFrame:
    """Upsert draft states with one batch arriving late and the oldest batch replayed."""
    batches = _split_by_time_range(
        Tables(spark, source).workspaces, "modified_at", delayed_from, delayed_until
    )
    target = new_work_dir(spark, "upsert_drill")
    for batch_id in ("early", "late", "middle", "early"):
        CurrentDrafts(spark, target).merge(batch_id, batches[batch_id])
    return (
        CurrentDrafts(spark, target)
        .read()
        .select(
            "workspace_id",
            "user_pk",
            "created_at",
            "modified_at",
            "status",
            "in_cart",
            "filter3",
            "task_progress",
        )
    )


def _split_by_time_range(
    df: DataFrame, column: str, start: date, end: date
) -> dict[str, DataFrame]:
    is_early = F.col(column) < F.lit(start)
    is_late = F.col(column) >= F.lit(end)
    return {
        "early": df.filter(is_early),
        "middle": df.filter(~is_early & ~is_late),
        "late": df.filter(is_late),
    }
