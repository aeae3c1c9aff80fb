"""Queries that run the polling job or analyse its raw response pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from editstream.jobs import rebuild, upkeep
from editstream.plans.shared_sql import (
    POLLED_EDITS_CTE,
    SIGHTINGS_CTE,
    parse_iso_timestamp_sql,
)
from editstream.reports import ingest
from editstream.schema.tables import (
    ARTICLE,
    ARTICLE_COUNTS,
    MINUTE_STATS,
    POLL_EDITS,
    SPIKES,
)
from editstream.session import create_work_dir
from editstream.sources import polls
from editstream.sources.datasets import read_dataset, read_edits
from editstream.store.store import Store
from editstream.streaming import changes, drill
from editstream.streaming.poll_ingest import start_poll_ingest
from editstream.streaming.replay import CATCH_UP_SPAN, replay_in_order

_POLLED_EDIT_COLUMNS = (
    "poll_id",
    "list_position",
    "event_time",
    *ARTICLE,
    "language",
    "user_name",
    "is_bot",
    "is_new_page",
    "delta_bytes",
    "comment",
)


def _read_poll_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "poll_pages")


def _run_ingest(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    start_query = partial(start_poll_ingest, store=store)
    replay_in_order(
        spark, data_dir, "poll_pages", "polled_at", start_query, CATCH_UP_SPAN
    )
    return store


def poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling job and return its edit table."""
    return _run_ingest(spark, data_dir).read(POLL_EDITS).select(*_POLLED_EDIT_COLUMNS)


POLL_INGEST_SQL = f"WITH {POLLED_EDITS_CTE} SELECT * FROM polled_edits"


def poll_ingest_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling job and return its edit stats per arrival minute."""
    return _run_ingest(spark, data_dir).read(MINUTE_STATS).drop("top_language")


POLL_INGEST_MINUTE_STATS_SQL = f"""
WITH {POLLED_EDITS_CTE}
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS total_edits,
       count(*) FILTER (is_bot) AS bot_edits, count(*) FILTER (NOT is_bot) AS human_edits,
       count(*) FILTER (is_new_page) AS new_pages, count(DISTINCT user_name) AS unique_editors
FROM polled_edits GROUP BY 1
"""


def poll_ingest_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling job and return its edit counts per article and arrival minute."""
    counts = _run_ingest(spark, data_dir).read(ARTICLE_COUNTS)
    return counts.select(
        "window_start", *ARTICLE, "window_minutes", "edit_count", "is_spike"
    )


POLL_INGEST_ARTICLE_COUNTS_SQL = f"""
WITH {POLLED_EDITS_CTE}
SELECT date_trunc('minute', event_time) AS window_start, title, wiki, 1 AS window_minutes,
       count(*) AS edit_count, edit_count >= 5 AS is_spike
FROM polled_edits GROUP BY 1, 2, 3
"""


def poll_ingest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling job and return its alert log."""
    return _run_ingest(spark, data_dir).read(SPIKES).drop("batch_id", "baseline_avg")


POLL_INGEST_SPIKES_SQL = f"""
WITH {POLLED_EDITS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY title, wiki, date_trunc('minute', event_time)
                                 ORDER BY event_time, poll_id, list_position) AS number
    FROM polled_edits
)
SELECT event_time AS detected_at, title, wiki, min(number) AS edits_in_window,
       1::DOUBLE AS spike_ratio, true AS is_active
FROM numbered WHERE number >= 5 GROUP BY 1, 2, 3
"""


def poll_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the polling job after an injected failure and count the edits stored per poll."""
    store = Store.temporary(spark)
    drill.ingest_with_injected_failure(
        _read_poll_pages(spark, data_dir), "polled_at", start_poll_ingest, store
    )
    return ingest.poll_progress(store.read(POLL_EDITS))


POLL_INGEST_RESTART_SQL = f"""
WITH {POLLED_EDITS_CTE}
SELECT poll_id, event_time AS polled_at, wiki, count(*) AS edits,
       sum(count(*)) OVER (ORDER BY event_time, poll_id)::BIGINT AS running_total
FROM polled_edits GROUP BY poll_id, event_time, wiki
"""


def polled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in the poll responses of all wikis, before deduplicating changes."""
    return polls.extract_changes(
        polls.deduplicate_pages(_read_poll_pages(spark, data_dir))
    )


POLLED_CHANGES_SQL = f"WITH {SIGHTINGS_CTE} SELECT * FROM sightings"


def dedup_polled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polled changes, counting occurrences and distinct users per dedup key."""
    return ingest.dedup_polled_changes(_read_poll_pages(spark, data_dir))


DEDUP_POLLED_CHANGES_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT poll_id, list_position, lang, title, change_timestamp, user_name,
       polled_at AS first_polled_at, max(polled_at) OVER change AS last_polled_at,
       count(*) OVER change AS sightings, count(DISTINCT user_name) OVER change AS users
FROM sightings WINDOW change AS (PARTITION BY lang, title, change_timestamp)
QUALIFY row_number() OVER (change ORDER BY polled_at, poll_id, list_position) = 1
"""


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls, overlap and overruns (full pages of new changes) per wiki and hour."""
    return ingest.poll_coverage(_read_poll_pages(spark, data_dir))


POLL_COVERAGE_SQL = f"""
WITH {SIGHTINGS_CTE}, ranked AS (
    SELECT poll_id, rank() OVER (change ORDER BY polled_at, poll_id) AS poll_rank,
           row_number() OVER (change ORDER BY polled_at, poll_id, list_position) AS number
    FROM sightings WINDOW change AS (PARTITION BY lang, title, change_timestamp)
), per_poll AS (
    SELECT poll_id, count(*) AS seen, count(*) FILTER (number = 1) AS fresh,
           count(*) >= 50 AND max(poll_rank) = 1 AS overrun
    FROM ranked GROUP BY poll_id
)
SELECT lang, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (json_type(doc, '$.query.recentchanges') IS DISTINCT FROM 'ARRAY')
           AS failed_polls,
       coalesce(sum(seen), 0)::BIGINT AS sightings, coalesce(sum(fresh), 0)::BIGINT AS new_changes,
       count(*) FILTER (overrun) AS overrun_polls
FROM distinct_polls LEFT JOIN per_poll USING (poll_id) GROUP BY 1, 2
"""


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of polled changes, retaining state for a fixed period only."""
    output_dir = create_work_dir(spark, "changes")
    checkpoint = create_work_dir(spark, "position")
    start_query = partial(
        changes.start_distinct_changes, folder=output_dir, checkpoint_path=checkpoint
    )
    replay_in_order(spark, data_dir, "poll_pages", "polled_at", start_query)
    return spark.read.schema(changes.CHANGE_SCHEMA).parquet(output_dir)


STREAM_DEDUP_CHANGES_SQL = f"""
WITH {SIGHTINGS_CTE}
SELECT DISTINCT lang, coalesce(title, '') AS title, {parse_iso_timestamp_sql("change_timestamp")} AS change_time
FROM sightings WHERE abs(epoch_us(change_time) - epoch_us(polled_at)) <= 3600000000
"""


def backfill_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the edit history, backfill missing changes from polls and return the added rows."""
    store = Store.temporary(spark)
    rebuild.rebuild_store(store, read_edits(spark, data_dir))
    upkeep.backfill_from_polls(store, _read_poll_pages(spark, data_dir))
    return (
        store.last_changes(POLL_EDITS)
        .select(*_POLLED_EDIT_COLUMNS)
        .drop("language", "comment")
    )


BACKFILL_FROM_POLLS_SQL = f"""
WITH {POLLED_EDITS_CTE}, candidates AS (
    SELECT p.* EXCLUDE (language, comment)
               REPLACE ({parse_iso_timestamp_sql("change_timestamp")} AS event_time)
    FROM polled_edits p JOIN kept USING (poll_id, list_position) WHERE kept.title IS NOT NULL
)
SELECT * FROM candidates c
WHERE event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM edits e WHERE e.title = c.title AND e.wiki = c.wiki
    AND date_trunc('second', e.event_time) = date_trunc('second', c.event_time))
"""
