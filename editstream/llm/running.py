"""Distributed running totals (prefix sums) over sequences too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from editstream.session import materialize


def range_partition(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition `rows` evenly by `sort_cols` and add the partition ID as column `piece`.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*sort_cols).withColumn("piece", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame, sort_cols: Sequence[str], by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add an inclusive running total for each of `values` within each non-null `by` group.

    `rows` must have a `piece` partition ID that is non-decreasing in `sort_cols` order. Partitions are
    summed independently, then offset by earlier totals, so only one row per partition goes to a single task.
    """
    keys = [*by, "piece"]
    frame_start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy(*by).orderBy("piece").rowsBetween(frame_start, -1)
    )
    partition_window = (
        Window.partitionBy(*keys).orderBy(*sort_cols).rowsBetween(frame_start, 0)
    )
    partition_totals = rows.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(*(F.sum(name).over(offset_window).alias(name) for name in values))
    running_totals = {
        name: F.sum(value).over(partition_window)
        + coalesce(col("carried")[name], lit(0))
        for name, value in values.items()
    }
    joined_df = rows.join(
        partition_totals.select(*keys, offsets.alias("carried")), keys
    )
    return joined_df.withColumns(running_totals).drop("carried")
