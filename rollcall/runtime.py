"""Spark session setup, checkpointing, staging and concurrent job submission."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The reports share many steps, but together they overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Iterative algorithms checkpoint on every iteration and need only the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The leaderboard's state has one row per center and day, which would not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "rollcall", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. Master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and survive executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/rollcall/{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table, which allows column pruning and has accurate size statistics.

    Use this instead of ``materialize`` for iterative self-joins. A checkpoint retains its plan's size
    estimate and each join multiplies the estimates, so query planning alone would soon take hours.
    The table is deleted when the application exits.
    """
    path = new_work_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    hadoop_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_python_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` and limit the Arrow batch size.

    The path is only needed when running from a source checkout. An existing batch size is not overridden.
    """
    worker_env = spark.sparkContext.environment
    existing_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[1])])
    )
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "2m")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small jobs do not leave the cluster idle.

    Results are returned in the order of ``items``. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
