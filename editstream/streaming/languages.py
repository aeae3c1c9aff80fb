"""Per-language edit counts over sliding windows, updated incrementally from a stream of edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.aggregates import sum_columns
from editstream.functions.times import (
    FIVE_MINUTES,
    time_bucket_index,
    time_bucket_to_timestamp,
)
from editstream.operators.ranking import top_per_group
from editstream.schema.spec import TableSpec
from editstream.session import cached
from editstream.store.store import Load, Store
from editstream.streaming.runner import TRIGGER, start_loads

LANGUAGE_WINDOWS = TableSpec(
    "language_windows",
    "window_start TIMESTAMP, language STRING, edit_count BIGINT, bot_edits BIGINT",
    dated_by="window_start",
    keys=("window_start", "language"),
)

_COUNTERS = ("edit_count", "bot_edits")


def start_rolling_languages(
    edits: DataFrame,
    store: Store,
    step: timedelta = FIVE_MINUTES,
    steps_per_window: int = 6,
    trigger: str = TRIGGER,
) -> StreamingQuery:
    """Count edits per language in windows of `steps_per_window` steps that slide by `step`.

    Counts are kept in the store rather than in streaming state, so edits can be arbitrarily late.
    Edits are pre-aggregated per step; only those counts are exploded into their windows.
    """

    def write_batch(load: Load, batch: DataFrame) -> None:
        window_starts = sequence(col("step") - (steps_per_window - 1), col("step"))
        delta = (
            batch.groupBy(
                time_bucket_index("event_time", step).alias("step"), "language"
            )
            .agg(count("*").alias("edit_count"), count_if("is_bot").alias("bot_edits"))
            .withColumn("start", explode(window_starts))
            .groupBy(
                time_bucket_to_timestamp(col("start"), step).alias("window_start"),
                "language",
            )
            .agg(*sum_columns(*_COUNTERS))
        )
        with cached(delta):
            load.add(LANGUAGE_WINDOWS, delta, _COUNTERS)

    projected = edits.select("event_time", "language", "is_bot")
    return start_loads(
        projected, store.create(LANGUAGE_WINDOWS), "languages", write_batch, trigger
    )


def top_languages_per_window(windows: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top `limit` languages by edit count for each stored window."""
    ranked = top_per_group(
        windows, ["window_start"], limit, desc("edit_count"), "language"
    )
    return ranked.select("window_start", "place", "language", *_COUNTERS)
