"""Merge activity intervals into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from editstream.functions.times import to_micros, micros_between


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add `run_start`, shared by a key's consecutive intervals that are at most `max_gap` apart.

    Callers should pass one interval per key and time bucket rather than individual edits. This
    bounds the rows per key by the number of buckets, even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = micros_between("_reach", start_col) <= to_micros(max_gap)
    new_run_start = when(continues_run, None).otherwise(col(start_col))
    return (
        intervals.withColumn("_reach", max_previous_end)
        .withColumn("run_start", F.max(new_run_start).over(window))
        .drop("_reach")
    )
