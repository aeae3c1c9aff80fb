"""Helpers for reading corpus tables and joining selected document keys back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from editstream.files import StoragePath

# Compressed text size that justifies a separate task, and Spark's minimum input split size.
_TASK_BYTES = 512 * 1024
_MIN_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning it if it is too small on disk to give every core a split."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = StoragePath(spark, f"{data_dir}/documents.parquet").size()
    n_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    return (
        docs.repartition(n_tasks)
        if n_tasks > size_bytes // _MIN_SPLIT_BYTES + 1
        else docs
    )


def document_key() -> Column:
    """Build a compact, non-null document key that sorts by `doc_id`, nulls first.

    Rows with the same `doc_id` and `text` are treated as the same document.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def lookup_documents_by_key(
    docs: DataFrame, keys: DataFrame, order: str = "key"
) -> DataFrame:
    """Return the row of `docs` matching each row of `keys` on `key` (see `document_key`).

    The columns of `docs` are returned unchanged, regardless of their names. Texts are shuffled
    once, and each partition is sorted by the column of `keys` named by `order`.
    """
    # If the join keys differed even in nullability, the join would cast them and shuffle again.
    join_key = document_key().cast(keys.schema["key"].dataType)
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    joined = keyed_docs.dropDuplicates(["key"]).join(keys, "key")
    return joined.sortWithinPartitions(order).select("row.*")
