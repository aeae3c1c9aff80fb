"""A recovery drill: break an ingest job between its table writes, restart it, and reconcile."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.aggregates import sum_columns
from editstream.functions.times import truncate_to_minute
from editstream.schema.spec import TableSpec
from editstream.schema.tables import ARTICLE_COUNTS, SPIKES
from editstream.session import create_work_dir
from editstream.sources.folders import stream_folder
from editstream.store.snapshot import Snapshot
from editstream.store.store import Load, Store
from editstream.store.table import Table
from editstream.streaming.runner import AVAILABLE_NOW

StartJob = Callable[..., StreamingQuery]


class PlannedOutage(OSError):
    """The failure with which a drill stops a job."""


class _UnwritableTable(Table):
    def write(self, *_, **__) -> None:
        raise PlannedOutage(self.spec.name)


class _FaultInjectingStore(Store):
    """A store in which some tables cannot be written, and no load can finish."""

    def __init__(self, store: Store, unwritable: Collection[str]):
        super().__init__(store.spark, store.location.path)
        self._unwritable = unwritable

    def table(self, spec: TableSpec) -> Table:
        table = super().table(spec)
        if spec.name in self._unwritable:
            return _UnwritableTable(self.spark, table.location.path, spec)
        return table

    def apply(
        self, name: str, write: Callable[[Load], object], follows: str | None = None
    ) -> bool:
        def write_and_fail(load: Load) -> None:
            write(load)
            raise PlannedOutage(name)

        return super().apply(name, write_and_fail, follows)


def ingest_with_injected_failure(
    rows: DataFrame,
    arrival: str,
    start_job: StartJob,
    store: Store,
    unwritable: Collection[str] = (ARTICLE_COUNTS.name, SPIKES.name),
) -> None:
    """Feed recorded `rows` to a job in two halves by `arrival`, with a crash during the second.

    The job stores the first half and stops. It then fails on the `unwritable` tables while the
    others take the second half, and is started once more to redo that batch. Unless there are no
    rows, it is an error if the crash does not leave that batch half done.
    """
    landing = create_work_dir(store.spark, "landing")

    def run(target: Store) -> None:
        arrivals = stream_folder(store.spark, landing, rows.schema.toDDL())
        start_job(arrivals, target, trigger=AVAILABLE_NOW).awaitTermination()

    middle = rows.agg(percentile_approx(unix_micros(arrival), 0.5)).first()[0]
    is_late = col(arrival) >= timestamp_micros(lit(middle or 0))
    rows.filter(~is_late).write.parquet(landing, mode="append")
    run(store)
    if middle is None:
        return
    rows.filter(is_late).write.parquet(landing, mode="append")
    try:
        run(_FaultInjectingStore(store, unwritable))
    except StreamingQueryException as failure:
        if PlannedOutage.__name__ not in str(failure):
            raise
    if not store.has_open_load():
        raise RuntimeError("the planned outage did not interrupt a load")
    run(store)


def reconcile(tables: Snapshot) -> DataFrame:
    """What each of the four tables holds for every minute, side by side."""

    def per_minute(rows: DataFrame, time: str, **amounts: Column) -> DataFrame:
        named = (amount.alias(name) for name, amount in amounts.items())
        return rows.select(truncate_to_minute(time).alias("minute_start"), *named)

    one = lit(1)
    entries = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            per_minute(tables.edits, "event_time", stored_edits=one),
            per_minute(
                tables.minute_stats, "window_start", minute_total=col("total_edits")
            ),
            per_minute(
                tables.article_counts,
                "window_start",
                article_rows=one,
                article_edits=col("edit_count"),
            ),
            per_minute(tables.spikes, "detected_at", alerts=one),
        ],
    )
    return entries.groupBy("minute_start").agg(*sum_columns(*entries.columns[1:]))
