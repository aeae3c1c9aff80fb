"""Rebuild stored tables from the full edit history."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from editstream.functions.fields import coalesce_zero
from editstream.operators.rollups import batch_article_counts, minute_stats
from editstream.operators.spikes import BATCH_MIN_EDITS, build_spike_alerts
from editstream.schema.tables import (
    ARTICLE_COUNTS,
    DASHBOARD_TABLES,
    EDITS,
    MINUTE_STATS,
    SPIKES,
)
from editstream.session import cached, run_concurrently
from editstream.store.snapshot import Snapshot
from editstream.store.store import Load, Store


def rebuild_store(store: Store, history: DataFrame) -> bool:
    """Create or rebuild the dashboard tables from `history`. Return False if already up to date."""
    store.create(*DASHBOARD_TABLES)
    edits = EDITS.shape(history)
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = (
        expr for name in edits.columns for expr in (col(name), col(name).isNull())
    )
    checksum = F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
    stats_exprs = (count("*"), checksum, count(EDITS.first_null()).alias("incomplete"))
    source_stats = edits.agg(*stats_exprs).first()
    if source_stats.incomplete:
        raise ValueError(f"{source_stats.incomplete} edits lack a required column")
    if store.read(EDITS).agg(*stats_exprs).first() == source_stats:
        return False

    def overwrite_tables(load: Load) -> None:
        with cached(batch_article_counts(edits)) as counts:
            run_concurrently(
                store.spark,
                partial(load.replace, EDITS, edits),
                partial(load.replace, MINUTE_STATS, minute_stats(edits)),
                partial(load.replace, ARTICLE_COUNTS, counts),
                partial(load.replace, SPIKES, build_spike_alerts(counts)),
            )

    store.run("rebuild", overwrite_tables)
    return True


def rebuild_minute_stats(store: Store, edits: DataFrame) -> None:
    """Recompute and overwrite the minute stats table from `edits`."""
    stats = minute_stats(edits)
    store.create(MINUTE_STATS)
    store.run("rebuild-minutes", lambda load: load.replace(MINUTE_STATS, stats))


def rebuild_article_counts(
    store: Store, edits: DataFrame, min_edits: int = BATCH_MIN_EDITS
) -> None:
    """Recompute and overwrite the article counts table, with `min_edits` as the spike threshold."""
    counts = batch_article_counts(edits, min_edits)
    store.create(ARTICLE_COUNTS)
    store.run("rebuild-articles", lambda load: load.replace(ARTICLE_COUNTS, counts))


def get_table_stats(snapshot: Snapshot) -> DataFrame:
    """Return each table's row count, number of edits covered and latest timestamp."""

    def compute_stats(
        table_name: str, df: DataFrame, edit_count: Column | str, time_col: str
    ) -> DataFrame:
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce_zero(F.sum(edit_count)).alias("edits_covered"),
            F.max(time_col).alias("newest"),
        )

    return reduce(
        DataFrame.union,
        [
            compute_stats(EDITS.name, snapshot.edits, lit(1), "event_time"),
            compute_stats(
                MINUTE_STATS.name, snapshot.minute_stats, "total_edits", "window_start"
            ),
            compute_stats(
                ARTICLE_COUNTS.name,
                snapshot.article_counts,
                "edit_count",
                "window_start",
            ),
            compute_stats(
                SPIKES.name, snapshot.spikes, "edits_in_window", "detected_at"
            ),
        ],
    )
