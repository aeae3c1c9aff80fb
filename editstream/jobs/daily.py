"""Daily incremental loads that append or merge edits into stored tables by UTC ingestion date."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    unix_date,
)

from editstream.functions.aggregates import COUNTERS, edit_counters, net_bytes
from editstream.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    to_utc_date,
    truncate_to_minute,
)
from editstream.operators.merges import insert_ignore, upsert_add
from editstream.operators.rollups import article_counts
from editstream.operators.spikes import (
    MINUTE_MIN_EDITS,
    flag_spikes,
    with_running_article_count,
)
from editstream.schema.spec import TableSpec
from editstream.schema.tables import ARTICLE, EDITS
from editstream.session import write_partition_dirs
from editstream.store.compaction import compact_table
from editstream.store.period import ALL_TIME
from editstream.store.store import Load, Store

MINUTE_COUNTERS = TableSpec(
    "minute_counters",
    """
    window_start TIMESTAMP, total_edits BIGINT, bot_edits BIGINT, human_edits BIGINT,
    new_pages BIGINT, loads INT, first_load DATE, last_load DATE
    """,
    dated_by="window_start",
    keys=("window_start",),
)

ARTICLE_MINUTES = TableSpec(
    "article_minutes",
    """
    window_start TIMESTAMP, title STRING, wiki STRING, edit_count BIGINT, is_spike BOOLEAN,
    last_load DATE, replaced_count BIGINT
    """,
    dated_by="window_start",
    keys=("window_start", *ARTICLE),
)

RUNNING_ALERTS = TableSpec(
    "running_alerts",
    """
    detected_at TIMESTAMP, title STRING, wiki STRING, edit_id BIGINT, edits_in_window BIGINT,
    spike_ratio DOUBLE, is_active BOOLEAN
    """,
    dated_by="detected_at",
    keys=("detected_at", *ARTICLE),
    defaults={"spike_ratio": 1.0, "is_active": True},
)

ARTICLE_TOTALS = TableSpec(
    "article_totals",
    """
    title STRING, wiki STRING, total_edits BIGINT, bot_edits BIGINT, net_bytes BIGINT,
    first_edit TIMESTAMP, last_edit TIMESTAMP, last_user STRING, last_load DATE,
    last_edit_id BIGINT
    """,
    dated_by=None,
    keys=ARTICLE,
)

# Maximum number of partitions an undated table can accumulate before they are compacted into one.
MAX_LAYERS = 8


class MergeSpec(NamedTuple):
    """A table's load steps: `summarise` edits by `load_date`, then `write` one date's rows."""

    spec: TableSpec
    summarise: Callable[[DataFrame], DataFrame]
    write: Callable[[Load, DataFrame], None]


class DailyBatch(NamedTuple):
    date: datetime.date
    delta: DataFrame


def with_load_date(edits: DataFrame) -> DataFrame:
    return edits.withColumn("load_date", to_utc_date("ingested_at"))


def build_daily_batches(history: DataFrame, merge_spec: MergeSpec) -> list[DailyBatch]:
    """Build a table's daily deltas, oldest first, in a single pass over `history`."""
    deltas = merge_spec.summarise(with_load_date(history))
    reader = history.sparkSession.read.schema(deltas.schema)
    return [
        DailyBatch(EPOCH.date() + epoch_day * DAY, reader.parquet(partition_dir.path))
        for epoch_day, partition_dir in write_partition_dirs(
            deltas, unix_date("load_date")
        ).items()
    ]


def merge_daily_batch(store: Store, batch: DailyBatch, merge_spec: MergeSpec) -> bool:
    """Merge a daily batch into the store unless already applied. Return True if the merge ran."""
    applied = store.apply(
        f"{merge_spec.spec.name}-{batch.date}",
        lambda load: merge_spec.write(load, batch.delta),
    )
    compact_undated_tables(store)
    return applied


def compact_undated_tables(store: Store) -> None:
    """Compact undated tables that exceed `MAX_LAYERS`, so load cost does not grow with each load.

    These tables have no closed date partitions for date-based compaction to process.
    """
    for table in store.tables():
        if (
            table.spec.dated_by is None
            and len(table.parts(str(EPOCH.date()))) > MAX_LAYERS
        ):
            compact_table(table, ALL_TIME, store.version())


def _aggregate_minute_counters(edits: DataFrame) -> DataFrame:
    window_start = truncate_to_minute("event_time").alias("window_start")
    return edits.groupBy("load_date", window_start).agg(
        *edit_counters(), lit(1).alias("loads")
    )


def _upsert_minute_counters(load: Load, delta: DataFrame) -> None:
    """Insert new minute windows and increment the counters of existing ones."""
    updates = {
        "first_load": least("load_date", "stored.first_load"),
        "last_load": greatest("load_date", "stored.last_load"),
    }
    load.add(MINUTE_COUNTERS, delta, [*COUNTERS, "loads"], updates)


def _overwrite_article_minutes(load: Load, delta: DataFrame) -> None:
    """Upsert the cumulative count per article and minute, recording the previous count."""
    cumulative_counts = upsert_add(
        load.stored_near(ARTICLE_MINUTES, delta),
        delta,
        ARTICLE_MINUTES.keys,
        ["edit_count"],
        {"last_load": col("load_date"), "replaced_count": col("stored.edit_count")},
    )
    load.upsert(ARTICLE_MINUTES, flag_spikes(cumulative_counts, MINUTE_MIN_EDITS))


def _compute_running_alerts(edits: DataFrame) -> DataFrame:
    """Return all candidate alerts whose running count meets the five-edit threshold."""
    candidates = with_load_date(with_running_article_count(edits).filter("is_spike"))
    return candidates.withColumnsRenamed(
        {"ingested_at": "detected_at", "running_count": "edits_in_window"}
    )


def _insert_running_alerts(load: Load, offers: DataFrame) -> None:
    """Insert the first candidate alert per article and ingestion time, skipping existing keys."""
    existing_alerts = load.stored_near(RUNNING_ALERTS, offers)
    new_alerts = insert_ignore(
        existing_alerts, offers, RUNNING_ALERTS.keys, order=["edits_in_window"]
    )
    load.upsert(RUNNING_ALERTS, new_alerts)


def _aggregate_article_totals(edits: DataFrame) -> DataFrame:
    return edits.groupBy("load_date", *ARTICLE).agg(
        count("*").alias("total_edits"),
        count_if("is_bot").alias("bot_edits"),
        net_bytes(),
        F.min("event_time").alias("first_edit"),
        F.max(struct("event_time", "edit_id", "user_name")).alias("last"),
    )


def _upsert_article_totals(load: Load, delta: DataFrame) -> None:
    """Update lifetime article totals, choosing the latest edit by event time, not load order."""
    stored_latest_edit = struct(
        col("stored.last_edit").alias("event_time"),
        col("stored.last_edit_id").alias("edit_id"),
        col("stored.last_user").alias("user_name"),
    )
    latest_edit = greatest("last", stored_latest_edit)
    updates = {
        "first_edit": least("first_edit", "stored.first_edit"),
        "last_edit": latest_edit["event_time"],
        "last_edit_id": latest_edit["edit_id"],
        "last_user": latest_edit["user_name"],
        "last_load": greatest("load_date", "stored.last_load"),
    }
    load.add(ARTICLE_TOTALS, delta, ["total_edits", "bot_edits", "net_bytes"], updates)


# Late-arriving edits are archived in the partition for their event date.
ARCHIVE_EDITS = MergeSpec(
    EDITS, lambda edits: edits, lambda load, edits: load.append(EDITS, edits)
)
ADD_MINUTE_COUNTERS = MergeSpec(
    MINUTE_COUNTERS, _aggregate_minute_counters, _upsert_minute_counters
)
OVERWRITE_ARTICLE_MINUTES = MergeSpec(
    ARTICLE_MINUTES,
    lambda edits: article_counts(edits, MINUTE, by=["load_date"]),
    _overwrite_article_minutes,
)
INSERT_RUNNING_ALERTS = MergeSpec(
    RUNNING_ALERTS, _compute_running_alerts, _insert_running_alerts
)
UPDATE_ARTICLE_TOTALS = MergeSpec(
    ARTICLE_TOTALS, _aggregate_article_totals, _upsert_article_totals
)
