"""Compact the small files produced by frequent loads into a few large files.

A compacted partition is written alongside its source partitions and published with a single rename.
Compaction does not change any rows, so it can run concurrently with the store's writer, and an
interrupted run needs no recovery. Source partitions stay in place for in-flight readers. After a
retention period they are moved to `_replaced`, where they remain as a backup.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate
from threading import Thread

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod

from editstream.functions.times import DAY, HOUR
from editstream.store.period import Period
from editstream.store.store import Store
from editstream.store.table import REMOVED, SOURCES_RETIRED, Partition, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2
RETENTION = HOUR

# Tiered compaction merges a stream's latest 16 loads into one partition, then 16 of those, and so
# on. Each date has at most a few dozen partitions, and a row is rewritten at most once per tier.
TIERS = (16, 16**2, 16**3)
RECENT_WINDOW = 2 * DAY


def compact(store: Store, before: date, retention: timedelta = RETENTION) -> None:
    """Compact all tables for dates before `before`; retire source partitions after `retention`."""
    _compact_store(store, Period.before(before), retention=retention)


class StreamCompactor:
    """Compacts a store concurrently with a streaming writer."""

    def __init__(self, store: Store):
        self._store = store
        self._version = store.version()
        self._closed_before: date | None = None
        self._thread: Thread | None = None

    def start(self) -> None:
        """Run pending compaction in a background thread, unless one is already running."""
        if self._thread is None or not self._thread.is_alive():
            self._thread = Thread(target=self._run_logged, name="compaction")
            self._thread.start()

    def run(self, now: datetime) -> None:
        """Compact recent loads when a tier boundary is crossed, and past dates once a day."""
        store = self._store
        previous = self._version
        current = self._store.version()
        if tier := max(
            (size for size in TIERS if current // size > previous // size), default=0
        ):
            _compact_store(
                store,
                Period.since(now - RECENT_WINDOW),
                after=previous - previous % tier,
            )
        self._version = current
        if self._closed_before != now.date():
            compact(store, before=now.date())
            self._closed_before = now.date()

    def _run_logged(self) -> None:
        try:
            self.run(datetime.now(UTC))
        except Exception:
            log.exception(
                "compaction failed; it will be tried again after the next batch"
            )


def _compact_store(
    store: Store,
    period: Period,
    after: float = -math.inf,
    retention: timedelta = RETENTION,
) -> None:
    version = store.version()
    for table in store.tables():
        compact_table(table, period, version, after)
        retire_compacted_partitions(table, period, version, retention)


def compact_table(
    table: Table, period: Period, up_to: float = math.inf, after: float = -math.inf
) -> None:
    """Compact partitions with versions in (`after`, `up_to`] for fragmented dates in `period`."""
    partitions, file_counts = {}, {}
    for day in table.dates(period):
        sources = [part for part in table.parts(day, up_to=up_to) if part.first > after]
        folders = [table.folder(day, part) for part in sources]
        target_count = math.ceil(
            sum(folder.size() for folder in folders) / TARGET_FILE_BYTES
        )
        is_compacted = sources and sources[0] == Partition.spanning(
            sources[-1].first, sources[0].last
        )
        if (
            not is_compacted
            and sum(folder.count("*.parquet") for folder in folders) > target_count
        ):
            partitions[day], file_counts[day] = sources, target_count
    if not partitions:
        return

    def lookup_by_date(values: Mapping[str, object]) -> Column:
        date_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
        return date_map[col(table.spec.date_column).cast("string")]

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        *offsets, total_files = accumulate(file_counts.values(), initial=0)
        bucket = pmod(F.hash(*table.spec.schema.names), lookup_by_date(file_counts))
        return df.repartitionById(
            total_files, lookup_by_date(dict(zip(file_counts, offsets))) + bucket
        )

    output_names = {
        day: Partition.spanning(partitions[day][-1].first, partitions[day][0].last).name
        for day in partitions
    }
    changes = table.net_effect(partitions)
    table.write(
        changes.filter(~col(REMOVED)),
        lookup_by_date(output_names),
        # Retain tombstones if the rows they delete may still exist in an older version.
        removed=(
            changes.filter(REMOVED) if table.spec.keys and after > -math.inf else None
        ),
        distribute=repartition_by_output_file,
    )


def retire_compacted_partitions(
    table: Table,
    period: Period,
    up_to: float = math.inf,
    retention: timedelta = RETENTION,
) -> None:
    """Move partitions that were superseded at least `retention` ago to `_replaced`."""
    backup = Table(table.spark, f"{table.location.path}/_replaced", table.spec)
    for day in table.dates(period):
        partitions = table.all_parts(day)
        for active in table.parts(day, up_to=up_to):
            covered = (
                p
                for p in partitions
                if active.first <= p.first <= p.last <= active.last
            )
            sources = [part for part in covered if part != active]
            folder = table.folder(day, active)
            if sources and folder.modified_at() <= datetime.now(UTC) - retention:
                if not (folder / SOURCES_RETIRED).exists():
                    (folder / SOURCES_RETIRED).touch()
                backup.folder(day).make_folder()
                for part in sources:
                    table.folder(day, part).rename(backup.folder(day, part))
