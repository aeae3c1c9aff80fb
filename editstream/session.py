"""Spark session setup and shared storage for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from editstream.files import StoragePath

# Write jobs apply these settings to any session they are given. They do not affect results.
REQUIRED_SETTINGS = {
    # The default, INT96, has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce the partitions of a small cached batch so that it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same few hundred generated classes; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("editstream").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="editstream-")
        )
    return context.getCheckpointDir()


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    return StoragePath(spark, path).make_temporary_folder().path


def apply_required_settings(spark: SparkSession) -> None:
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss.

    Unlike `DataFrame.checkpoint`, this also replaces Spark's size estimate with the actual size.
    Estimates propagated through iterative joins grow until query planning stalls.
    `reader` overrides the session used to read the data back, and `options` are passed to the
    Parquet writer.
    """
    spark = rows.sparkSession
    work_dir = create_work_dir(spark, "step")
    apply_required_settings(spark)
    rows.write.options(**options).parquet(work_dir, mode="append")
    return (reader or spark).read.schema(rows.schema).parquet(work_dir)


def write_partition_dirs(
    rows: DataFrame, partition_col: Column
) -> dict[int, StoragePath]:
    """Write `rows` to shared storage in one pass; return partition paths in ascending order."""
    root = StoragePath(rows.sparkSession, create_work_dir(rows.sparkSession, "split"))
    apply_required_settings(rows.sparkSession)
    rows.withColumn("split", partition_col).write.parquet(
        root.path, mode="append", partitionBy="split"
    )
    partition_values = (
        name.removeprefix("split=")
        for name in root.names()
        if name.startswith("split=")
    )
    return {
        value: root / f"split={value}" for value in sorted(map(int, partition_values))
    }


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this block completes."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the row count is at most `max_rows`."""
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, and unpersist on exit.

    The cache is populated eagerly so that concurrent actions do not race to fill it. Writing to a
    table invalidates caches derived from it, so any such write should come last.
    """
    apply_required_settings(rows.sparkSession)
    rows.persist()
    try:
        rows.write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
