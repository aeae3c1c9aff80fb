"""Exact percentiles of groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_bits: int = 20,
    copies: str | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column `value_col` for each group.

    `percentiles` maps output column names to percentages. A histogram with bins of width
    2^`band_bits` locates each percentile's bin, and only the distinct values in those bins are
    sorted. `copies` optionally names a frequency column giving the number of rows each represents.
    """
    row_count = F.sum(copies or lit(1)).alias("count")

    def reaches_percentile(count: Column, percent: int) -> Column:
        return count * 100 >= col("_total") * percent

    binned = rows.withColumn("_band", shiftright(value_col, band_bits))
    group_window = Window.partitionBy(*keys)
    cumulative_count = col("_through")
    preceding_count = col("_through") - col("count")
    percentile_bins = (
        binned.groupBy(*keys, "_band")
        .agg(row_count)
        .withColumns(
            {
                "_total": F.sum("count").over(group_window),
                "_through": F.sum("count").over(group_window.orderBy("_band")),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    reaches_percentile(cumulative_count, p)
                    & ~reaches_percentile(preceding_count, p)
                    for p in percentiles.values()
                ),
            )
        )
        .select(*keys, "_band", "_total", preceding_count.alias("_before"))
    )
    bin_cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        binned.groupBy(*keys, "_band", value_col)
        .agg(row_count)
        .join(percentile_bins, [*keys, "_band"])
        .withColumn("_through", col("_before") + bin_cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(
                    when(reaches_percentile(cumulative_count, percent), col(value_col))
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
