"""Queries on edit spikes and the rules that detect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.operators import rollups
from editstream.operators import spikes as rules
from editstream.plans.shared_sql import (
    BATCH_GROUPS_CTE,
    FIVE_MINUTE_START,
    SPIKE_MINUTES_CTE,
)
from editstream.reports import spikes
from editstream.sources.datasets import read_dataset, read_edits


def running_article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edit's running count per article and arrival minute, as in the polling job."""
    return rules.with_running_article_count(read_edits(spark, data_dir)).drop(
        "ingested_at"
    )


RUNNING_ARTICLE_COUNT_SQL = """
SELECT edit_id, title, wiki, date_trunc('minute', ingested_at) AS window_start,
       row_number() OVER (PARTITION BY title, wiki, window_start ORDER BY ingested_at, edit_id)
           AS running_count,
       running_count >= 5 AS is_spike
FROM edits
"""


def minute_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute article counts in one pass, using the polling job's spike rule."""
    return rollups.minute_article_counts(read_edits(spark, data_dir)).drop(
        "batch_id", "counted_at"
    )


MINUTE_ARTICLE_COUNTS_SQL = """
SELECT date_trunc('minute', ingested_at) AS window_start, title, wiki, count(*) AS edit_count,
       1 AS window_minutes, edit_count >= 5 AS is_spike
FROM edits GROUP BY 1, 2, 3
"""


def running_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts for the edit history in one pass, using the polling job's spike rule."""
    return rules.detect_running_spikes(read_edits(spark, data_dir)).drop("batch_id")


RUNNING_SPIKES_SQL = f"""
SELECT ingested_at AS detected_at, n.title, n.wiki, min(running_count) AS edits_in_window,
       1::DOUBLE AS spike_ratio, true AS is_active
FROM ({RUNNING_ARTICLE_COUNT_SQL}) n JOIN edits USING (edit_id) WHERE is_spike GROUP BY 1, 2, 3
"""


def event_log_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the windowed counts and spike rule to a clickstream by passing its column names."""
    events = read_dataset(spark, data_dir, "events")
    return rules.detect_event_bursts(
        events, time="ts", key="event_type", user="user_id", width="1 hour", threshold=5
    )


EVENT_LOG_BURSTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, event_count >= 5 AS is_spike,
       list(ts ORDER BY ts)[5] AS crossed_at
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2
"""


def spike_baseline_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high-volume five-minute windows with the article's previous-hour baseline."""
    return spikes.spike_baseline_ratio(read_edits(spark, data_dir))


SPIKE_BASELINE_RATIO_SQL = f"""
WITH busy AS (
    SELECT {FIVE_MINUTE_START} AS window_start, title, wiki, count(*) AS edits_in_window
    FROM edits GROUP BY ALL HAVING edits_in_window > 10
), rated AS (
    SELECT *, (SELECT count(*) / 12 FROM edits e WHERE e.title = b.title AND e.wiki = b.wiki
               AND event_time >= window_start - INTERVAL 1 HOUR AND event_time < window_start
              ) AS baseline_avg
    FROM busy b
)
SELECT *, edits_in_window / nullif(baseline_avg, 0) AS spike_ratio FROM rated
"""


def sliding_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in a ten-second sliding window and flag those the per-batch rule missed."""
    return spikes.sliding_bursts(read_edits(spark, data_dir))


SLIDING_BURSTS_SQL = """
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY title, wiki ORDER BY epoch_us(event_time)
                             RANGE 9999999 PRECEDING) AS burst_size,
           count(*) OVER (PARTITION BY title, wiki, batch_id) AS batch_size
    FROM edits
)
SELECT title, wiki, date_trunc('minute', event_time) AS window_start, min(event_time) AS first_at,
       max(burst_size) AS peak_edits, max(batch_size) AS batch_peak, batch_peak <= 10 AS missed
FROM sized WHERE burst_size > 10 GROUP BY 1, 2, 3
"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive spike minutes into episodes, with their duration and peak."""
    return spikes.spike_episodes(read_edits(spark, data_dir))


SPIKE_EPISODES_SQL = f"""
WITH {SPIKE_MINUTES_CTE}, numbered AS (
    SELECT *, epoch(window_start) / 60
              - row_number() OVER (PARTITION BY title, wiki ORDER BY window_start) AS episode
    FROM spike_minutes
)
SELECT title, wiki, min(window_start) AS started_at,
       max(window_start) + INTERVAL 1 MINUTE AS ended_at, count(DISTINCT window_start) AS minutes,
       count(*) AS edits, count(DISTINCT user_name) AS editors, max(size) AS peak_edits,
       first(window_start ORDER BY size DESC, window_start) AS peak_at
FROM numbered
JOIN (SELECT *, date_trunc('minute', event_time) AS window_start FROM edits)
    USING (title, wiki, window_start)
GROUP BY title, wiki, episode
"""


def spike_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with editor stats and the article's edit counts before and after it."""
    return spikes.spike_context(read_edits(spark, data_dir))


SPIKE_CONTEXT_SQL = f"""
WITH {BATCH_GROUPS_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, title, wiki, user_name) AS own_edits
    FROM edits JOIN batch_groups USING (batch_id, title, wiki) WHERE size > 10
), alerts AS (
    SELECT batch_id, title, wiki, detected_at, first_at, last_at, size AS edits_in_window,
           count(*) FILTER (is_bot) AS bot_edits,
           coalesce(sum(delta_bytes), 0)::BIGINT AS net_bytes,
           count(DISTINCT nullif(user_name, '')) AS editors,
           first(user_name ORDER BY own_edits DESC, user_name) FILTER (user_name <> '')
               AS top_editor
    FROM members GROUP BY ALL
)
SELECT * EXCLUDE (first_at, last_at),
       (SELECT count(*) FROM edits e WHERE e.title = a.title AND e.wiki = a.wiki
        AND event_time >= first_at - INTERVAL 15 MINUTE AND event_time < first_at) AS edits_before,
       (SELECT count(*) FROM edits e WHERE e.title = a.title AND e.wiki = a.wiki
        AND event_time > last_at AND event_time <= last_at + INTERVAL 15 MINUTE) AS edits_after
FROM alerts a
"""


def cross_wiki_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that spike on multiple wikis in the same hour, and which wiki spiked first."""
    return spikes.cross_wiki_spikes(read_edits(spark, data_dir))


CROSS_WIKI_SPIKES_SQL = f"""
WITH {SPIKE_MINUTES_CTE}, onsets AS (
    SELECT title, wiki, date_trunc('hour', window_start) AS hour_start, min(window_start) AS onset,
           sum(size) AS size
    FROM spike_minutes WHERE title <> '' GROUP BY ALL
)
SELECT title, hour_start, count(*) AS wikis, first(wiki ORDER BY onset, wiki) AS first_wiki,
       min(onset) AS first_onset, max(onset) AS last_onset, sum(size)::BIGINT AS spike_edits
FROM onsets GROUP BY title, hour_start HAVING wikis >= 2
"""


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both spike rules at every threshold from 2 to 20."""
    return spikes.spike_threshold_sweep(read_edits(spark, data_dir))


SPIKE_THRESHOLD_SWEEP_SQL = """
WITH sizes AS (
    SELECT 'batch' AS scope, title, wiki, count(*) AS size, count(*) FILTER (is_bot) AS bots
    FROM edits GROUP BY batch_id, title, wiki
    UNION ALL
    SELECT 'minute', title, wiki, count(*), count(*) FILTER (is_bot)
    FROM edits GROUP BY date_trunc('minute', ingested_at), title, wiki
), thresholds AS (
    SELECT unnest(['batch', 'minute']) AS scope, range::INT AS min_edits FROM range(2, 21)
)
SELECT t.scope, min_edits, count(size) AS spikes,
       count(DISTINCT (title, wiki)) FILTER (size > 0) AS articles,
       coalesce(sum(size), 0)::BIGINT AS edits_covered,
       count(*) FILTER (bots * 2 > size) AS bot_led_spikes
FROM thresholds t LEFT JOIN sizes s ON s.scope = t.scope AND size >= min_edits GROUP BY 1, 2
"""


def spike_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spiking articles into stories: connected components linked by shared human editors."""
    return spikes.spike_story_clusters(read_edits(spark, data_dir))


SPIKE_STORY_CLUSTERS_SQL = f"""
WITH RECURSIVE {SPIKE_MINUTES_CTE}, articles AS (
    SELECT [title, wiki] AS article, count(*) AS minutes FROM spike_minutes GROUP BY 1
), visits AS (
    SELECT DISTINCT user_name, date_trunc('hour', event_time) AS hour, [title, wiki] AS article
    FROM (SELECT *, date_trunc('minute', event_time) AS window_start FROM edits)
    JOIN spike_minutes USING (title, wiki, window_start) WHERE user_name <> '' AND NOT is_bot
), links AS MATERIALIZED (
    SELECT DISTINCT a.article AS here, b.article AS there
    FROM visits a JOIN visits b USING (user_name, hour)
), reachable AS (
    SELECT article, article AS other FROM articles
    UNION
    SELECT article, there FROM reachable JOIN links ON here = other
)
SELECT article[1] AS title, article[2] AS wiki, min(other)[1] AS story_title,
       min(other)[2] AS story_wiki, count(*) AS story_size, minutes AS spike_minutes
FROM reachable JOIN articles USING (article) GROUP BY article, minutes
"""
