"""Worker configuration and array helpers for processing Arrow batches with NumPy."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MAX_BATCH_BYTES = 4 * 1024**2

# Parquet options for rows with large binary values, since readers load a whole row group at once.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}


def configure_python_workers(spark: SparkSession) -> None:
    """Cap Arrow batch size in bytes and let workers import the library from a shared checkout."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_python_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary index of each non-empty word, plus the dictionary."""
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
