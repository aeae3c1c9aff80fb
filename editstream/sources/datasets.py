"""Readers for the raw inputs and edit history, stored in a data directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.files import StoragePath
from editstream.schema.tables import EDITS
from editstream.sources.feed import FRAME_SCHEMA
from editstream.sources.folders import comfortable_read_bytes, stream_folder
from editstream.sources.polls import PAGE_SCHEMA
from editstream.sources.topic import MESSAGE_SCHEMA
from editstream.store.store import Store

SCHEMAS = {
    "edits": EDITS.columns,
    "feed_frames": FRAME_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "poll_pages": PAGE_SCHEMA,
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
}

# Target compressed bytes per parsing task, and Spark's minimum input split size.
_PARSE_TASK_BYTES = 400 * 1024
_MIN_SPLIT_BYTES = 4 * 1024**2


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edit history from a data directory, or the edits table if `data_dir` is a store."""
    store = Store(spark, data_dir)
    return (
        store.read(EDITS) if store.version() else read_dataset(spark, data_dir, "edits")
    )


def get_dataset_size(spark: SparkSession, data_dir: str, name: str) -> int:
    return StoragePath(spark, f"{data_dir}/{name}.parquet").size()


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(
        read_dataset(spark, data_dir, name), get_dataset_size(spark, data_dir, name)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a dataset's files directly, for jobs that do not depend on micro-batch boundaries."""
    max_bytes = comfortable_read_bytes(spark)
    rows = stream_folder(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], max_bytes)
    return spread(rows, get_dataset_size(spark, data_dir, name))


def spread(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition raw input that is too small on disk to split but decompresses to large JSON."""
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _PARSE_TASK_BYTES,
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return rows.repartition(num_tasks) if num_tasks > 2 * num_splits else rows
