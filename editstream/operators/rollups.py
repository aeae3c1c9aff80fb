"""Dashboard rollups: per-minute statistics and article edit counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by

from editstream.functions.aggregates import COUNTERS, edit_counters, sum_columns
from editstream.functions.times import MINUTE, time_bucket_index, time_bucket_start
from editstream.operators.spikes import BATCH_MIN_EDITS, MINUTE_MIN_EDITS, flag_spikes
from editstream.schema.tables import ARTICLE


def minute_stats(
    edits: DataFrame,
    by: Sequence[str] = (),
    time_col: str = "event_time",
    window_duration: timedelta = MINUTE,
    arrival: Column | None = None,
) -> DataFrame:
    """Compute edit counters and exact distinct editor counts per tumbling window and `by` group.

    `top_language` is the language of the first edit to arrive in the window. Arrival order defaults
    to `edit_id`; if `arrival` is given, it is used instead and its minimum is returned as
    `first_arrival`. Selecting a string in the main aggregation would force Spark to sort all edits,
    so the language is selected from per-language totals.
    """
    keys = [*by, "window_start"]
    windowed = edits.withColumn(
        "window_start", time_bucket_start(time_col, window_duration)
    )
    arrival_order = col("edit_id") if arrival is None else arrival
    totals = (
        windowed.groupBy(*keys, "language")
        .agg(*edit_counters(), F.min(arrival_order).alias("position"))
        .groupBy(*keys)
        .agg(
            *sum_columns(*COUNTERS),
            min_by("language", "position").alias("top_language"),
            F.min("position").alias("first_arrival"),
        )
    )
    editor_counts = windowed.groupBy(*keys).agg(
        count_distinct("user_name").alias("unique_editors")
    )
    stats = totals.join(editor_counts, keys, "left").select(
        *keys, *COUNTERS, "unique_editors", "top_language", "first_arrival"
    )
    return stats.drop("first_arrival") if arrival is None else stats


def batch_article_counts(
    edits: DataFrame, min_edits: int = BATCH_MIN_EDITS
) -> DataFrame:
    """Count edits per article and batch, and flag spikes.

    The five-minute window is only a label; each count covers the whole batch.
    """
    counts = edits.groupBy("batch_id", *ARTICLE).agg(
        F.max("ingested_at").alias("counted_at"),
        F.min("event_time").alias("window_start"),
        lit(5).alias("window_minutes"),
        count("*").alias("edit_count"),
    )
    return flag_spikes(counts, min_edits)


def article_counts(
    edits: DataFrame,
    window_duration: timedelta,
    time_col: str = "event_time",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count edits per article, tumbling window of `time_col` and `by` group."""
    return edits.groupBy(
        *by,
        time_bucket_start(time_col, window_duration).alias("window_start"),
        *ARTICLE,
    ).agg(count("*").alias("edit_count"))


def minute_article_counts(
    edits: DataFrame, time_col: str = "ingested_at", min_edits: int = MINUTE_MIN_EDITS
) -> DataFrame:
    """Count edits per article and minute in the article table's schema, one batch per minute."""
    counts = article_counts(edits, MINUTE, time_col).withColumns(
        {
            "window_minutes": lit(1),
            "batch_id": time_bucket_index("window_start", MINUTE),
            "counted_at": col("window_start"),
        }
    )
    return flag_spikes(counts, min_edits)


def spike_minutes(edits: DataFrame, min_edits: int = MINUTE_MIN_EDITS) -> DataFrame:
    """Return the event-time minutes in which an article has at least `min_edits` edits."""
    return article_counts(edits, MINUTE).filter(col("edit_count") >= min_edits)
