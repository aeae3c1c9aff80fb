"""Queries over the edit topic: the main streaming job and the other consumers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.times import DAY, add_interval
from editstream.operators.recency import latest
from editstream.plans.dashboard import DASHBOARD_SNAPSHOT_SQL
from editstream.plans.shared_sql import ACCEPTED_CTE, FIVE_MINUTE_START
from editstream.reports import dashboard, ingest
from editstream.schema.tables import (
    ARTICLE,
    ARTICLE_COUNTS,
    EDIT_FIELDS,
    MINUTE_STATS,
    QUARANTINE,
    SPIKES,
    TOPIC_EDITS,
)
from editstream.session import create_work_dir
from editstream.sources import topic
from editstream.sources.datasets import (
    read_dataset,
    read_edits,
    read_for_parsing,
    stream_dataset,
)
from editstream.store.snapshot import Snapshot
from editstream.store.store import Store
from editstream.streaming import alerts, drill, languages, minutes, responses
from editstream.streaming.replay import replay_in_order
from editstream.streaming.runner import AVAILABLE_NOW
from editstream.streaming.topic_ingest import start_topic_ingest


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "topic_messages")


def _run_ingest(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    start_topic_ingest(
        _read_message_stream(spark, data_dir), store, AVAILABLE_NOW
    ).awaitTermination()
    return store


def topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return its edit table."""
    edits = _run_ingest(spark, data_dir).read(TOPIC_EDITS)
    return edits.select("topic_partition", "topic_offset", "batch_start", *EDIT_FIELDS)


TOPIC_INGEST_SQL = f"WITH {ACCEPTED_CTE} SELECT * EXCLUDE (appended_at) FROM accepted"


def topic_ingest_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return its per-minute stats."""
    return _run_ingest(spark, data_dir).read(MINUTE_STATS)


TOPIC_INGEST_MINUTE_STATS_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS total_edits,
       count(*) FILTER (is_bot) AS bot_edits, count(*) FILTER (NOT is_bot) AS human_edits,
       count(*) FILTER (is_new_page) AS new_pages, count(DISTINCT user_name) AS unique_editors,
       first(language ORDER BY appended_at, topic_partition, topic_offset) AS top_language
FROM accepted GROUP BY 1
"""


def topic_ingest_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return its edit counts per article and batch."""
    counts = _run_ingest(spark, data_dir).read(ARTICLE_COUNTS)
    batch_start = add_interval("counted_at", -topic.BATCH_INTERVAL).alias("batch_start")
    return counts.select(
        batch_start,
        *ARTICLE,
        "window_start",
        "window_minutes",
        "edit_count",
        "is_spike",
    )


TOPIC_INGEST_ARTICLE_COUNTS_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT batch_start, title, wiki, min(event_time) AS window_start, 5 AS window_minutes,
       count(*) AS edit_count, edit_count > 10 AS is_spike
FROM accepted GROUP BY batch_start, title, wiki
"""


def topic_ingest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return its spike alerts."""
    return _run_ingest(spark, data_dir).read(SPIKES).drop("batch_id")


TOPIC_INGEST_SPIKES_SQL = f"""
SELECT batch_start + INTERVAL 10 SECOND AS detected_at, title, wiki, edit_count AS edits_in_window,
       NULL::DOUBLE AS baseline_avg, NULL::DOUBLE AS spike_ratio, true AS is_active
FROM ({TOPIC_INGEST_ARTICLE_COUNTS_SQL}) WHERE is_spike
"""


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and compute all six dashboard panels from its output tables."""
    store = _run_ingest(spark, data_dir)
    return dashboard.read(store, "dashboard", as_of=latest(store.read(TOPIC_EDITS)))


TOPIC_TO_DASHBOARD_SQL = f"""
WITH {ACCEPTED_CTE}, edits AS MATERIALIZED (
    SELECT *, xor(topic_offset * 4096, topic_partition) AS edit_id,
           epoch_us(batch_start) AS batch_id, batch_start + INTERVAL 10 SECOND AS ingested_at
    FROM accepted
)
{DASHBOARD_SNAPSHOT_SQL}
"""


def topic_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the main streaming job between its writes, restart it, and reconcile its tables."""
    store = Store.temporary(spark)
    messages = read_dataset(spark, data_dir, "topic_messages")
    drill.ingest_with_injected_failure(
        messages, "appended_at", start_topic_ingest, store
    )
    return drill.reconcile(Snapshot.of_store(store))


TOPIC_INGEST_RESTART_SQL = f"""
WITH stats AS (
    SELECT window_start AS minute_start, total_edits FROM ({TOPIC_INGEST_MINUTE_STATS_SQL})
), articles AS (
    SELECT date_trunc('minute', window_start) AS minute_start, count(*) AS entries,
           sum(edit_count)::BIGINT AS covered
    FROM ({TOPIC_INGEST_ARTICLE_COUNTS_SQL}) GROUP BY 1
), spikes AS (
    SELECT date_trunc('minute', detected_at) AS minute_start, count(*) AS raised
    FROM ({TOPIC_INGEST_SPIKES_SQL}) GROUP BY 1
)
SELECT minute_start, coalesce(total_edits, 0) AS stored_edits, stored_edits AS minute_total,
       coalesce(entries, 0) AS article_rows, coalesce(covered, 0) AS article_edits,
       coalesce(raised, 0) AS alerts
FROM stats FULL JOIN articles USING (minute_start) FULL JOIN spikes USING (minute_start)
"""


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason."""
    decoded = topic.decode_messages(read_for_parsing(spark, data_dir, "topic_messages"))
    store = Store.temporary(spark, QUARANTINE)
    store.run(
        "quarantine",
        lambda load: load.append(QUARANTINE, topic.get_rejected_messages(decoded)),
    )
    return (
        store.read(QUARANTINE).withColumn("value_bytes", length("value")).drop("value")
    )


TOPIC_QUARANTINE_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT topic_partition, topic_offset, appended_at, reason, octet_length(value)::INT AS value_bytes
FROM decoded WHERE reason IS NOT NULL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges, which the streaming job silently skips."""
    return ingest.topic_offset_gaps(read_dataset(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, lag(topic_offset) OVER log + 1 AS first_missing,
       topic_offset - 1 AS last_missing, topic_offset - first_missing AS lost_messages,
       lag(appended_at) OVER log AS before_at, appended_at AS after_at
FROM topic_messages WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY lost_messages > 0
"""


def replay_edits_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored edits for a new consumer and return the published messages."""
    target = topic.FolderTopic(create_work_dir(spark, "topic"))
    target.publish(topic.edits_to_messages(read_edits(spark, data_dir)))
    return target.read(spark).select(
        col("topic_offset").alias("edit_id"),
        col("value").cast("string").alias("message"),
    )


def _run_watermarked_minute_stats(
    spark: SparkSession, data_dir: str, read_span: timedelta = DAY, **rule: str
) -> DataFrame:
    store = Store.temporary(spark)

    def start_query(messages: DataFrame, trigger: str) -> StreamingQuery:
        edits = topic.decode_edits(messages)
        return minutes.start_minute_stats(edits, store, trigger=trigger, **rule)

    replay_in_order(
        spark, data_dir, "topic_messages", "appended_at", start_query, read_span
    )
    return store.read(MINUTE_STATS).drop("top_language")


def stream_stats_with_watermark(
    spark: SparkSession,
    data_dir: str,
    watermark_delay: str = "10 minutes",
    read_span: timedelta = DAY,
) -> DataFrame:
    """Compute per-minute stats with bounded state; edits behind the watermark may be dropped.

    Each read covers one `read_span` of arrival time, and the watermark advances between reads.
    """
    return _run_watermarked_minute_stats(
        spark, data_dir, read_span, late_limit=watermark_delay
    )


def late_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edits that each candidate watermark delay could drop from the per-minute stats."""
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    return ingest.late_limit_sweep(topic.decode_edits(messages))


LATE_LIMIT_SWEEP_SQL = f"""
WITH {ACCEPTED_CTE}, lagging AS (
    SELECT event_time, max(event_time) OVER (ORDER BY appended_at) AS newest,
           unnest([1, 2, 5, 10, 30, 60, 360, 1440]) AS limit_minutes
    FROM accepted
), judged AS (SELECT *, event_time < newest - to_minutes(limit_minutes) AS at_risk FROM lagging)
SELECT limit_minutes, count(*) AS edits, count(*) FILTER (at_risk) AS edits_at_risk,
       count(DISTINCT date_trunc('minute', event_time)) FILTER (at_risk) AS minutes_at_risk
FROM judged GROUP BY limit_minutes
"""


def stream_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute stats by broker time, so the watermark bounds state without data loss."""
    return _run_watermarked_minute_stats(spark, data_dir, time="appended_at")


STREAM_ARRIVAL_STATS_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT date_trunc('minute', appended_at) AS window_start, count(*) AS total_edits,
       count(*) FILTER (is_bot) AS bot_edits, count(*) FILTER (NOT is_bot) AS human_edits,
       count(*) FILTER (is_new_page) AS new_pages, count(DISTINCT user_name) AS unique_editors
FROM accepted GROUP BY 1
"""


def stream_rolling_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the top languages per 30-minute window with a 5-minute slide."""
    store = Store.temporary(spark)
    edits = topic.decode_edits(_read_message_stream(spark, data_dir))
    languages.start_rolling_languages(
        edits, store, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return languages.top_languages_per_window(store.read(languages.LANGUAGE_WINDOWS))


STREAM_ROLLING_LANGUAGES_SQL = f"""
WITH {ACCEPTED_CTE}, placed AS (
    SELECT {FIVE_MINUTE_START} - to_minutes(unnest(range(0, 30, 5))) AS window_start, language,
           is_bot
    FROM accepted
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, language)::INT AS place,
       language, count(*) AS edit_count, count(*) FILTER (is_bot) AS bot_edits
FROM placed GROUP BY window_start, language QUALIFY place <= 15
"""


def stream_alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of edits to an article, expiring after an inactivity timeout."""
    store = Store.temporary(spark)
    messages = _read_message_stream(spark, data_dir)
    alerts.start_alert_lifecycle(
        messages, store, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return store.read(alerts.RUN_ALERTS)


STREAM_ALERT_LIFECYCLE_SQL = f"""
WITH {ACCEPTED_CTE}, gaps AS (
    SELECT title, wiki, event_time, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY title, wiki ORDER BY event_time) AS gap
    FROM accepted
), runs AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (
        PARTITION BY title, wiki ORDER BY event_time) AS run
    FROM gaps
)
SELECT title, wiki, min(event_time) AS started_at,
       list(event_time ORDER BY event_time)[5] AS detected_at, max(event_time) AS last_edit_at,
       count(*) AS edits,
       last_edit_at >= (SELECT max(appended_at) - INTERVAL 15 MINUTE FROM decoded) AS is_active
FROM runs GROUP BY title, wiki, run HAVING count(*) >= 5
"""


def stream_new_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join page creations to other users' edits of the same page within 30 minutes."""
    store = Store.temporary(spark)
    edits = topic.decode_edits(_read_message_stream(spark, data_dir))
    responses.start_new_page_responses(
        edits, store, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return store.read(responses.PAGE_RESPONSES)


STREAM_NEW_PAGE_RESPONSES_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT title, wiki, c.event_time AS created_at, c.user_name AS creator,
       r.event_time AS responded_at, r.user_name AS responder, r.is_bot AS responder_is_bot
FROM accepted c JOIN accepted r USING (title, wiki)
WHERE c.is_new_page AND NOT r.is_new_page
  AND r.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE
  AND r.user_name <> '' AND r.user_name IS DISTINCT FROM c.user_name
"""
