"""Table maintenance: late data repair, alert expiry, deduplication and backfill."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from editstream.functions.fields import coalesce_zero
from editstream.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    truncate_to_minute,
    parse_time,
    time_bucket_index,
)
from editstream.operators.rollups import batch_article_counts, minute_stats
from editstream.operators.spikes import (
    ALERT_TTL_MINUTES,
    get_expired_alerts,
    build_spike_alerts,
)
from editstream.schema.tables import (
    ARTICLE,
    ARTICLE_COUNTS,
    EDIT_FIELDS,
    EDITS,
    MINUTE_STATS,
    POLL_EDITS,
    SPIKES,
)
from editstream.session import broadcast_if_small, cached, materialize, run_concurrently
from editstream.sources import polls
from editstream.store.period import Period
from editstream.store.store import Load, Store

DISTINCT_EDITS = replace(EDITS, name="distinct_edits").with_columns(
    "copies BIGINT NOT NULL, last_ingested_at TIMESTAMP NOT NULL"
)


def is_late(threshold: timedelta = MINUTE) -> Column:
    return micros_between("event_time", "ingested_at") > to_micros(threshold)


def _recompute_minute_stats(edits: DataFrame, changed_edits: DataFrame) -> DataFrame:
    """Recompute stats from all `edits` for only the minutes affected by `changed_edits`."""
    minute = truncate_to_minute("event_time").alias("window_start")
    affected = broadcast_if_small(
        changed_edits.select(minute).distinct(), max_rows=2_000_000
    )
    return minute_stats(
        edits.select("*", minute).join(affected, "window_start", "left_semi")
    )


def repair_minutes(store: Store, edits: DataFrame, late_edits: DataFrame) -> DataFrame:
    """Upsert stats recomputed from all `edits` for only the minutes affected by `late_edits`.

    Returns each affected minute's edit and distinct editor counts before and after the repair.
    """
    before = store.read(MINUTE_STATS)
    period_edits = edits.filter(
        Period.covering(late_edits, "event_time").holds("event_time")
    )
    recomputed = _recompute_minute_stats(period_edits, late_edits)
    store.run("repair-minutes", lambda load: load.upsert(MINUTE_STATS, recomputed))
    stat_cols = ("window_start", "total_edits", "unique_editors")
    after = store.last_changes(MINUTE_STATS).select(*stat_cols)
    return after.join(
        before.select(*stat_cols).toDF("window_start", "edits", "editors"),
        "window_start",
        "left",
    ).select(
        "window_start",
        when(col("edits").isNull(), "inserted").otherwise("updated").alias("outcome"),
        coalesce_zero("edits").alias("edits_before"),
        col("total_edits").alias("edits_after"),
        coalesce_zero("editors").alias("editors_before"),
        col("unique_editors").alias("editors_after"),
    )


def expire_alerts(
    store: Store, as_of: datetime | None = None, ttl_minutes: float = ALERT_TTL_MINUTES
) -> None:
    """Mark stored alerts older than `ttl_minutes` as inactive."""
    store.run(
        "expire-alerts",
        lambda load: load.upsert(
            SPIKES, get_expired_alerts(load.stored(SPIKES), as_of, ttl_minutes)
        ),
    )


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits, keeping the first with its number of `copies` and last ingestion time."""
    return edits.groupBy(*EDIT_FIELDS).agg(
        F.min("edit_id").alias("edit_id"),
        min_by("batch_id", "edit_id").alias("batch_id"),
        min_by("ingested_at", "edit_id").alias("ingested_at"),
        count("*").alias("copies"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def write_distinct_edits(store: Store, edits: DataFrame) -> None:
    """Write the deduplicated edit history to a store that does not have one yet."""
    store.create(DISTINCT_EDITS).apply(
        "distinct-edits",
        lambda load: load.append(DISTINCT_EDITS, distinct_edits(edits)),
    )


def backfill_from_polls(store: Store, pages: DataFrame) -> None:
    """Backfill missing polled changes into the edit table and its three rollups.

    A change is skipped if its article already has an edit in the same second. Only the minutes
    covered by the changes are compared and recomputed.
    """
    polled = polls.deduplicate_changes(
        polls.extract_changes(pages).dropna(subset=["title"])
    )
    changes = (
        polls.normalize_polled(polled)
        .withColumn("event_time", parse_time(col("change_timestamp")))
        .dropna(subset=["event_time"])
    )
    second = time_bucket_index("event_time", SECOND).alias("second")

    def load_missing_edits(load: Load) -> None:
        with cached(changes):
            period_edits = load.stored(EDITS, Period.covering(changes, "event_time"))
            existing = period_edits.select(*ARTICLE, second).distinct()
            missing = changes.select("*", second).join(
                existing, existing.columns, "left_anti"
            )
            new_edits = _assign_negative_ids(materialize(missing), load.stored(EDITS))
        counts = batch_article_counts(new_edits)
        stats = _recompute_minute_stats(
            period_edits.unionByName(EDITS.shape(new_edits)), new_edits
        )
        run_concurrently(
            store.spark,
            partial(load.append, POLL_EDITS, new_edits),
            partial(load.upsert, MINUTE_STATS, stats),
            partial(load.upsert, ARTICLE_COUNTS, counts),
            partial(load.upsert, SPIKES, build_spike_alerts(counts)),
        )

    store.run("backfill", load_missing_edits)


def _assign_negative_ids(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Shift edit and batch ids below zero and all stored ids, a range ingest jobs never use."""
    cols = ("edit_id", "batch_id")
    max_ids = edits.agg(*map(F.max, cols)).first()
    min_ids = stored.agg(*map(F.min, cols)).first()
    offsets = (
        (max_id or 0) + 1 - min(min_id or 0, 0)
        for max_id, min_id in zip(max_ids, min_ids)
    )
    return edits.withColumns(
        {name: col(name) - offset for name, offset in zip(cols, offsets)}
    )
