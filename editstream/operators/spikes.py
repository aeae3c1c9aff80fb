"""Breaking-news spike detection based on per-batch edit counts or per-minute running counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, window

from editstream.functions.fields import coalesce_zero
from editstream.functions.times import get_cutoff_time, truncate_to_minute
from editstream.operators.ranking import top_per_group
from editstream.operators.sequences import KeyedSequences
from editstream.schema.tables import ARTICLE

# An article spikes with more than ten edits in a batch, or with five or more in a minute.
BATCH_MIN_EDITS = 11
MINUTE_MIN_EDITS = 5

ALERT_TTL_MINUTES = 15


def flag_spikes(
    counts: DataFrame, min_edits: int, count_col: str = "edit_count"
) -> DataFrame:
    return counts.withColumn("is_spike", col(count_col) >= min_edits)


def build_spike_alerts(counts: DataFrame) -> DataFrame:
    """Build an active alert for each flagged row of the article table.

    This rule has no baseline, so `baseline_avg` and `spike_ratio` are null.
    """
    null_double = lit(None).cast("double")
    return counts.filter("is_spike").select(
        "batch_id",
        *ARTICLE,
        col("counted_at").alias("detected_at"),
        col("edit_count").alias("edits_in_window"),
        null_double.alias("baseline_avg"),
        null_double.alias("spike_ratio"),
        lit(True).alias("is_active"),
    )


def get_expired_alerts(
    alerts: DataFrame,
    as_of: datetime | None,
    ttl_minutes: float = ALERT_TTL_MINUTES,
    time: str = "detected_at",
) -> DataFrame:
    """Return active alerts older than `ttl_minutes` at `as_of`, marked as inactive."""
    is_expired = col("is_active") & (col(time) < get_cutoff_time(as_of, ttl_minutes))
    return alerts.filter(is_expired).withColumn("is_active", lit(False))


def with_running_article_count(
    edits: DataFrame, min_edits: int = MINUTE_MIN_EDITS
) -> DataFrame:
    """Add a running count per article and ingestion minute, flagging counts >= `min_edits`."""
    windowed = edits.select(
        "edit_id",
        *ARTICLE,
        truncate_to_minute("ingested_at").alias("window_start"),
        "ingested_at",
    )
    sequences = KeyedSequences.balanced(
        windowed, keys=(*ARTICLE, "window_start"), order=("ingested_at", "edit_id")
    ).with_running_total("running_count", lit(1))
    running_counts = sequences.rows.select(*windowed.columns, "running_count")
    return flag_spikes(running_counts, min_edits, "running_count")


def detect_running_spikes(
    edits: DataFrame,
    min_edits: int = MINUTE_MIN_EDITS,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one alert per article and ingestion time with a running count >= `min_edits`.

    Counts reset each minute. Each alert reports the first running count at that ingestion time
    that meets the threshold. This is derived from aggregated counts, which avoids numbering
    individual edits. Running counts resume from `prior_counts`, the counts of previously ingested
    edits per article and minute.
    """
    ingest_counts = (
        edits.groupBy(*ARTICLE, col("ingested_at").alias("detected_at"))
        .agg(count("*").alias("arrived"), F.min("batch_id").alias("batch_id"))
        .withColumn("window_start", truncate_to_minute("detected_at"))
    )
    keys = (*ARTICLE, "window_start")
    running_count = F.sum("arrived").over(
        Window.partitionBy(*keys).orderBy("detected_at")
    )
    if prior_counts is not None:
        ingest_counts = ingest_counts.join(
            prior_counts.select(*keys, "edit_count"), list(keys), "left"
        )
        running_count += coalesce_zero("edit_count")
    first_count = col("reached") - col("arrived") + 1
    return (
        ingest_counts.withColumn("reached", running_count)
        .filter(col("reached") >= min_edits)
        .select(
            "batch_id",
            "detected_at",
            *ARTICLE,
            greatest(first_count, lit(min_edits)).alias("edits_in_window"),
            lit(1.0).alias("spike_ratio"),
            lit(True).alias("is_active"),
        )
    )


def detect_event_bursts(
    events: DataFrame, time: str, key: str, user: str, width: str, threshold: int
) -> DataFrame:
    """Count events per `key` and window, flagging spikes and recording when `threshold` was hit.

    Works on any event log. `width` is an interval such as "1 hour"; `time` may be a timestamp
    column with or without a time zone.
    """
    windowed = events.dropna(subset=[time, key]).select(
        window(time, width)["start"].alias("window_start"),
        key,
        col(user).alias("_user"),
        col(time).alias("crossed_at"),
    )
    group_cols = ["window_start", key]
    counts = windowed.groupBy(*group_cols).agg(
        count("*").alias("event_count"), count_distinct("_user").alias("unique_users")
    )
    threshold_crossings = (
        top_per_group(windowed.drop("_user"), group_cols, threshold, "crossed_at")
        .filter(col("place") == threshold)
        .drop("place")
    )
    return flag_spikes(counts, threshold, "event_count").join(
        threshold_crossings, group_cols, "left"
    )
