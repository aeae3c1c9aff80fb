"""One-step-ahead forecasts of edit counts per wiki, used as the velocity chart's baseline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from editstream.functions.fields import coalesce_zero
from editstream.functions.times import (
    DAY,
    EPOCH,
    FIVE_MINUTES,
    floor_div,
    time_bucket_index,
    time_bucket_to_timestamp,
)
from editstream.models.training import fit_ridge_regression
from editstream.operators.recency import latest
from editstream.session import materialize

# Lengths, in time windows, of the short trailing means used as forecast features.
SHORT_SPANS = (1, 3, 12)


def _build_dense_counts(
    edits: DataFrame, width: timedelta, test_slot: int, end_slot: int
) -> DataFrame:
    """Build zero-filled counts per time window for each wiki seen before `test_slot`.

    Covers the test day, days with edits and the days right after them. Each `day` also includes
    the previous day's windows as lookback. On all other days, the trailing means and counts are 0,
    so they have zero error for any coefficients and can be omitted without changing the fit.
    """
    counts = materialize(
        edits.groupBy("wiki", time_bucket_index("event_time", width).alias("slot"))
        .agg(count("*").alias("actual"))
        .filter(col("slot") < end_slot)
    )
    slots_per_day = DAY // width
    day = col("day")
    slot = col("slot")
    grid = (
        counts.filter(slot < test_slot)
        .groupBy("wiki", floor_div(slot, slots_per_day).alias("day"))
        .agg(F.min(slot).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("wiki")))
        .withColumn(
            "day", explode(array(day, day + 1, lit(test_slot // slots_per_day)))
        )
        .distinct()
        .repartition("wiki", "day")
        .withColumn(
            "slot",
            explode(sequence((day - 1) * slots_per_day, (day + 1) * slots_per_day - 1)),
        )
        .filter((slot >= col("first")) & (slot < end_slot))
    )
    return grid.join(counts, ["wiki", "slot"], "left").fillna({"actual": 0})


def _with_trailing_means(counts: DataFrame, slots_per_day: int) -> DataFrame:
    """Add each wiki's trailing means, and its daily mean (`level`) scaled by the global trend."""
    wiki_day_window = Window.partitionBy("wiki", "day").orderBy("slot")
    slot_window = Window.partitionBy("slot")

    def trailing_mean(span: int) -> Column:
        cumulative_sums = (
            coalesce_zero(
                F.sum("actual").over(
                    wiki_day_window.rowsBetween(Window.unboundedPreceding, -lag)
                )
            )
            for lag in (1, span + 1)
        )
        observed_slots = least(col("slot") - col("first"), lit(span))
        return coalesce_zero(
            try_divide(next(cumulative_sums) - next(cumulative_sums), observed_slots)
        )

    def pooled_mean(mean_col: str) -> Column:
        global_ratio = try_divide(
            F.sum(mean_col).over(slot_window), F.sum("level").over(slot_window)
        )
        return col("level") * coalesce_zero(global_ratio)

    return (
        counts.withColumns(
            {
                "level": trailing_mean(slots_per_day),
                **{f"own_{n}": trailing_mean(n) for n in SHORT_SPANS},
            }
        )
        .filter(col("slot") >= col("day") * slots_per_day)
        .withColumns({f"pooled_{n}": pooled_mean(f"own_{n}") for n in SHORT_SPANS})
    )


def forecast_edit_velocity(
    edits: DataFrame, as_of: datetime | None = None, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Forecast each of the last day's windows completed by `as_of`, using only preceding windows.

    A ridge regression on the trailing means is fitted on earlier days. Windows are weighted
    inversely to their wiki's `level`, since larger counts have higher variance. `as_of` defaults
    to the latest ingestion time.
    """
    as_of = as_of or latest(edits) or EPOCH
    end_slot = (as_of - EPOCH) // width
    test_slot = (as_of - EPOCH).days * DAY // width
    counts = _build_dense_counts(edits, width, test_slot, end_slot)
    examples = materialize(_with_trailing_means(counts, DAY // width))
    features = {
        name: col(name) for name in examples.columns if name not in counts.columns
    }
    is_train = col("slot") < test_slot
    prediction = fit_ridge_regression(
        examples.filter(is_train), features, "actual", 1 / (1 + col("level"))
    )
    return examples.filter(~is_train).select(
        "wiki",
        time_bucket_to_timestamp(col("slot"), width).alias("window_start"),
        "actual",
        greatest(prediction, lit(0.0)).alias("forecast"),
    )
