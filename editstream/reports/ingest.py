"""Ingestion health reports: throughput, latency, gaps, data loss and rejected records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    rank,
    shiftright,
    struct,
    when,
)

from editstream.functions.aggregates import sum_columns
from editstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_utc_date,
    floor_div,
    truncate_to_hour,
    to_micros,
    micros_between,
    truncate_to_minute,
    time_bucket_index,
    time_buckets_between,
)
from editstream.operators.quantiles import exact_percentiles
from editstream.operators.sequences import KeyedSequences
from editstream.session import materialize
from editstream.sources import polls
from editstream.sources.feed import classify_frames

# Batch IDs and offsets are partitioned into blocks of 2^n consecutive values.
_BATCH_BLOCK_BITS = 10
_OFFSET_BLOCK_BITS = 16


def feed_frame_outcomes(frames: DataFrame) -> DataFrame:
    """Count frames per hour and outcome: published, filtered out or malformed."""
    return (
        classify_frames(frames)
        .groupBy(truncate_to_hour("received_at").alias("hour_start"), "outcome")
        .agg(count("*").alias("frames"), F.min("frame_id").alias("first_frame_id"))
    )


def ingest_metrics(edits: DataFrame) -> DataFrame:
    """Count ingested edits per batch and wiki, with overall and per-wiki running totals."""
    block = shiftright("batch_id", _BATCH_BLOCK_BITS)
    per_wiki = edits.groupBy("batch_id", "wiki").agg(count("*").alias("edits"))
    per_batch = per_wiki.groupBy("batch_id").agg(F.sum("edits").alias("batch_edits"))
    wikis = KeyedSequences.cut_by(per_wiki, ["wiki"], ["batch_id"], block)
    batches = KeyedSequences.cut_by(per_batch, [], ["batch_id"], block)
    return (
        wikis.with_running_total("wiki_running_total", "edits")
        .rows.join(
            batches.with_running_total("running_total", "batch_edits").rows, "batch_id"
        )
        .select(
            "batch_id",
            "wiki",
            "edits",
            "batch_edits",
            "running_total",
            "wiki_running_total",
        )
    )


def poll_progress(edits: DataFrame) -> DataFrame:
    """Count the edits ingested by each poll, with a running total across all wikis."""
    per_poll = edits.groupBy(
        "poll_id", col("ingested_at").alias("polled_at"), "wiki"
    ).agg(count("*").alias("edits"))
    sequence = KeyedSequences.cut_by(
        per_poll, [], ["polled_at", "poll_id"], time_bucket_index("polled_at", HOUR)
    )
    return sequence.with_running_total("running_total", "edits").rows


def ingest_lateness(edits: DataFrame) -> DataFrame:
    """Return ingestion latency stats per wiki and day, with exact percentiles."""
    group_keys = ["wiki", "ingest_date"]
    delay = col("delay")

    def count_edits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    by_delay = edits.groupBy(
        "wiki",
        to_utc_date("ingested_at").alias("ingest_date"),
        micros_between("event_time", "ingested_at").alias("delay"),
    )
    delays = materialize(by_delay.count())
    counts = delays.groupBy(*group_keys).agg(
        F.sum("count").alias("edits"),
        count_edits_if(delay < 0).alias("future_edits"),
        count_edits_if(delay > to_micros(MINUTE)).alias("over_1_minute"),
        count_edits_if(delay > to_micros(HOUR)).alias("over_1_hour"),
        F.max(delay).alias("max_us"),
    )
    percentile_levels = {"p50_us": 50, "p99_us": 99}
    percentiles = exact_percentiles(
        delays, group_keys, "delay", percentile_levels, copies="count"
    )
    return counts.join(percentiles, group_keys).select(
        *counts.drop("max_us").columns, "p50_us", "p99_us", "max_us"
    )


def late_limit_sweep(
    edits: DataFrame, watermark_delays: Sequence[int] = (1, 2, 5, 10, 30, 60, 360, 1440)
) -> DataFrame:
    """Count the at-risk topic edits and minute windows for each watermark delay, in minutes.

    An edit is at risk of being dropped if it lags the maximum event time seen up to and including
    its append time by more than the delay, since the watermark may already have passed it.
    """
    arrivals = materialize(edits.groupBy("appended_at", "event_time").count())
    sequence = KeyedSequences.cut_by(
        arrivals, [], ["appended_at"], time_bucket_index("appended_at", MINUTE)
    )
    delay_us = col("limit_minutes").cast("bigint") * to_micros(MINUTE)
    at_risk = micros_between("event_time", "newest") > delay_us
    return (
        sequence.with_running_maximum("newest", "event_time")
        .rows.withColumn("limit_minutes", explode(lit(list(watermark_delays))))
        .groupBy("limit_minutes")
        .agg(
            F.sum("count").alias("edits"),
            F.sum(when(at_risk, col("count")).otherwise(0)).alias("edits_at_risk"),
            count_distinct(when(at_risk, truncate_to_minute("event_time"))).alias(
                "minutes_at_risk"
            ),
        )
    )


def ingest_gaps(edits: DataFrame, gap_threshold: timedelta = MINUTE) -> DataFrame:
    """Find ingestion gaps and count the edits made during each gap that were ingested later.

    A gap longer than `gap_threshold` cannot fit in a time bucket of that size, so only the first
    and last timestamps of each bucket are compared. An edit made during a gap is recovered if and
    only if `ingested_at > event_time`, so edits are pre-aggregated by event time before the join.
    """
    buckets = (
        edits.groupBy("ingested_at")
        .count()
        .groupBy(time_bucket_index("ingested_at", gap_threshold).alias("slot"))
        .agg(
            F.min("ingested_at").alias("resumed_at"),
            min_by("count", "ingested_at").alias("resume_edits"),
            F.max("ingested_at").alias("last"),
        )
    )
    gap_us = micros_between("silent_from", "resumed_at")
    gaps = (
        KeyedSequences.cut_by(
            buckets, [], ["slot"], time_bucket_index("resumed_at", DAY)
        )
        .with_previous("last")
        .rows.select(
            col("previous.last").alias("silent_from"), "resumed_at", "resume_edits"
        )
        .filter(gap_us > to_micros(gap_threshold))
        .withColumn(
            "hour", explode(time_buckets_between("silent_from", "resumed_at", HOUR))
        )
    )
    event_time = col("event_time")
    edit_counts = (
        edits.filter(col("ingested_at") > event_time).groupBy(event_time).count()
    )
    join_condition = [
        col("hour") == time_bucket_index(event_time, HOUR),
        event_time > col("silent_from"),
        event_time < col("resumed_at"),
    ]
    gap_seconds = floor_div(gap_us, to_micros(SECOND)).alias("silent_seconds")
    return (
        gaps.join(
            edit_counts.withColumnRenamed("count", "recovered_edits"),
            join_condition,
            "left",
        )
        .groupBy("silent_from", "resumed_at", gap_seconds, "resume_edits")
        .agg(*sum_columns("recovered_edits"))
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges: messages the consumer never received."""
    offset = col("topic_offset")
    prev_offset = col("previous.topic_offset")
    partition_logs = KeyedSequences.cut_by(
        messages.select("topic_partition", offset, "appended_at"),
        ["topic_partition"],
        ["topic_offset"],
        piece=shiftright(offset, _OFFSET_BLOCK_BITS),
    )
    return (
        partition_logs.with_previous("appended_at")
        .rows.filter(offset - prev_offset > 1)
        .select(
            "topic_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("lost_messages"),
            col("previous.appended_at").alias("before_at"),
            col("appended_at").alias("after_at"),
        )
    )


def dedup_polled_changes(pages: DataFrame) -> DataFrame:
    """Deduplicate polled changes, counting the occurrences and distinct user names of each."""
    first_seen = col("first")
    return (
        polls.extract_changes(polls.deduplicate_pages(pages))
        .groupBy(*polls.CHANGE_KEY)
        .agg(
            F.min(struct(*polls.OCCURRENCE_ORDER, "user_name")).alias("first"),
            F.max("polled_at").alias("last_polled_at"),
            count("*").alias("sightings"),
            count_distinct("user_name").alias("users"),
        )
        .select(
            first_seen["poll_id"].alias("poll_id"),
            first_seen["list_position"].alias("list_position"),
            *polls.CHANGE_KEY,
            first_seen["user_name"].alias("user_name"),
            first_seen["polled_at"].alias("first_polled_at"),
            "last_polled_at",
            "sightings",
            "users",
        )
    )


def poll_coverage(pages: DataFrame, page_size: int = polls.PAGE_SIZE) -> DataFrame:
    """Report failed polls, overlap and overruns per wiki and hour.

    An overrun is a poll that returned a full page of new changes, so it may have missed others.
    """
    parsed = polls.parse_pages(polls.deduplicate_pages(pages))
    change_window = Window.partitionBy(*polls.CHANGE_KEY).orderBy(
        "polled_at", "poll_id"
    )
    new_change_counts = (
        polls.explode_pages(parsed)
        .withColumn("poll_rank", rank().over(change_window))
        .filter(col("poll_rank") == 1)
        .groupBy(*polls.CHANGE_KEY, "poll_id")
        .count()
        .groupBy("poll_id")
        .agg(count("*").alias("new_changes"), F.sum("count").alias("unseen"))
    )
    change_count = col("sightings")
    return (
        parsed.select(
            "poll_id", "lang", "polled_at", array_size("changes").alias("sightings")
        )
        .join(new_change_counts, "poll_id", "left")
        .groupBy("lang", truncate_to_hour("polled_at").alias("hour_start"))
        .agg(
            count("*").alias("polls"),
            count_if(change_count.isNull()).alias("failed_polls"),
            *sum_columns("sightings", "new_changes"),
            count_if(
                (change_count >= page_size) & (col("unseen") == change_count)
            ).alias("overrun_polls"),
        )
    )
