"""Hot key detection and salted joins for skewed data.

Hot keys are detected by sampling, which affects how work is distributed but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MIN_PIECE_ROWS = 100_000
MAX_PIECES = 32_768
SAMPLES_PER_PIECE = 16


def fair_share(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per split, aiming for a few splits per shuffle task to balance load."""
    num_splits = min(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_PIECES
    )
    return max(MIN_PIECE_ROWS, total_rows // num_splits)


def describe_hot_keys(
    rows: DataFrame, summarize: Callable[[DataFrame, int], DataFrame]
) -> pa.Table | None:
    """Collect `summarize(sample, samples_per_split)`, or return None if no key needs splitting.

    Collecting keeps the summary consistent across later passes over `rows`. The sample size is
    capped, so the summary can be broadcast regardless of the size of `rows`.
    """
    total_rows = rows.count()
    rows_per_split = fair_share(rows.sparkSession, total_rows)
    if total_rows <= 2 * rows_per_split:
        return None
    samples_per_split = min(SAMPLES_PER_PIECE, rows_per_split)
    sample = rows.sample(samples_per_split / rows_per_split, seed=0).limit(
        2 * SAMPLES_PER_PIECE * MAX_PIECES
    )
    summary = summarize(sample, samples_per_split).toArrow()
    return summary if summary.num_rows else None


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: str = "edit_id",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, spreading the hot keys of `rows` across buckets by hashing `salt`.

    Only the hot keys' rows in `other` are replicated, once per salt bucket. If `rows` is expensive
    to compute, pass a cheaper DataFrame with the same keys as `sampled` for hot key detection.
    """

    def count_salt_buckets(sample: DataFrame, samples_per_split: int) -> DataFrame:
        num_buckets = ceil(count("*") / samples_per_split).alias("_lanes")
        return sample.groupBy(*keys).agg(num_buckets).filter(col("_lanes") > 1)

    hot_keys = describe_hot_keys(
        (rows if sampled is None else sampled).select(*keys), count_salt_buckets
    )
    return _join_with_salt_buckets(rows, other, list(keys), how, salt, hot_keys)


def salted_join_with_counts(
    rows: DataFrame, counts: DataFrame, keys: Sequence[str], salt: str = "edit_id"
) -> DataFrame:
    """Run an inner `salted_join` against a stored table of unique keys and their row `count`.

    Hot keys are identified from `counts`, so `rows` is scanned only once. There are fewer hot keys
    than splits, which makes them safe to collect.
    """
    rows_per_split = fair_share(
        rows.sparkSession, counts.agg(F.sum("count")).first()[0] or 0
    )
    bucket_counts = counts.select(
        *keys, ceil(col("count") / rows_per_split).alias("_lanes")
    )
    hot_keys = bucket_counts.filter(col("_lanes") > 1).toArrow()
    return _join_with_salt_buckets(
        rows, counts.drop("count"), list(keys), "inner", salt, hot_keys
    )


def _join_with_salt_buckets(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    salt: str,
    hot: pa.Table | None,
) -> DataFrame:
    if not hot:
        return rows.join(other, keys, how)
    hot = broadcast(rows.sparkSession.createDataFrame(hot))
    num_buckets = coalesce("_lanes", lit(1))
    rows = rows.join(hot, keys, "left").withColumn(
        "_lane", pmod(xxhash64(salt), num_buckets)
    )
    other = other.join(hot, keys, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return rows.join(other, [*keys, "_lane"], how).drop("_lane", "_lanes")
