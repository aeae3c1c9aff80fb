"""Incremental updates to the minute stats table, with unbounded or watermark-bounded lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.aggregates import COUNTERS
from editstream.functions.fields import coalesce_zero
from editstream.functions.times import truncate_to_minute
from editstream.operators.merges import upsert_add
from editstream.operators.rollups import minute_stats
from editstream.schema.tables import EDITS, LIVE_MINUTE_STATS, MINUTE_STATS
from editstream.store.period import Period
from editstream.store.store import Load, Store
from editstream.streaming.runner import TRIGGER, start_loads

_EDITOR_BUCKETS = 128


def merge_minute_stats(load: Load, edits: DataFrame, arrival: Column) -> None:
    """Merge a batch of edits into the stored per-minute stats, regardless of lateness.

    Distinct counts are not additive, so editors already in the edit table for the same minute are
    subtracted. This lookup reads only two stored columns, and only for the affected minutes.
    """
    batch_period = Period.covering(edits, "event_time")
    join_keys = ["window_start", "user_name"]

    def get_editors_by_minute(df: DataFrame) -> DataFrame:
        return (
            df.select(truncate_to_minute("event_time"), "user_name")
            .toDF(*join_keys)
            .distinct()
        )

    returning_counts = (
        get_editors_by_minute(load.stored(EDITS, batch_period))
        .join(get_editors_by_minute(edits), join_keys)
        .groupBy("window_start")
        .agg(count("*").alias("returning"))
    )
    delta = (
        minute_stats(edits, arrival=arrival)
        .join(returning_counts, "window_start", "left")
        .withColumn(
            "unique_editors", col("unique_editors") - coalesce_zero("returning")
        )
    )
    # A minute rebuilt by a batch job has a null `first_arrival`, so it keeps its `top_language`.
    stored = col("stored")
    is_earliest = stored.isNull() | (col("first_arrival") < stored["first_arrival"])
    first_edit_cols = {
        name: when(is_earliest, col(name)).otherwise(stored[name])
        for name in ("top_language", "first_arrival")
    }
    existing = load.stored(LIVE_MINUTE_STATS, batch_period)
    counters = [*COUNTERS, "unique_editors"]
    merged = upsert_add(
        existing, delta, LIVE_MINUTE_STATS.keys, counters, first_edit_cols
    )
    load.upsert(LIVE_MINUTE_STATS, merged)


def stream_minute_stats(
    edits: DataFrame, late_limit: str | None = None, time: str = "event_time"
) -> DataFrame:
    """Aggregate a stream of edits into one-minute windows on `time`, for update output mode.

    `late_limit`, such as "10 minutes", sets a watermark: Spark evicts state for closed windows and
    drops their late rows. State holds a row per editor rather than a set per minute, so a busy
    minute's state is spread across all partitions. Streaming deduplication has no map-side step,
    so edits are first deduplicated on a salted key to limit skew from high-volume editors.
    """
    if late_limit is not None:
        edits = edits.withWatermark(time, late_limit)
    windowed = edits.withColumn("window", window(time, "1 minute"))
    salt = pmod(xxhash64("edit_id"), lit(_EDITOR_BUCKETS)).alias("lane")
    salted_editors = (
        windowed.select("window", "user_name", salt).dropna().dropDuplicates()
    )
    distinct_editors = salted_editors.drop("lane").dropDuplicates()
    return (
        windowed.select("window", "is_bot", "is_new_page")
        .unionByName(distinct_editors, allowMissingColumns=True)
        .groupBy("window")
        .agg(
            count_if(col("user_name").isNull()).alias("total_edits"),
            count_if("is_bot").alias("bot_edits"),
            count_if(~col("is_bot")).alias("human_edits"),
            count_if("is_new_page").alias("new_pages"),
            count("user_name").alias("unique_editors"),
        )
        .select(col("window.start").alias("window_start"), *COUNTERS, "unique_editors")
    )


def start_minute_stats(
    edits: DataFrame,
    store: Store,
    late_limit: str | None = "10 minutes",
    time: str = "event_time",
    trigger: str = TRIGGER,
) -> StreamingQuery:
    """Upsert per-minute stats using only streaming state, without an edit table."""
    return start_loads(
        stream_minute_stats(edits, late_limit, time),
        store.create(MINUTE_STATS),
        "minute-stats",
        lambda load, updates: load.upsert(MINUTE_STATS, updates),
        trigger,
        output_mode="update",
    )
