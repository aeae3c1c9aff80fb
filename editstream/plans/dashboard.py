"""Dashboard queries over an edit history, with lookback windows ending at the last ingest time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.operators.recency import latest
from editstream.plans.shared_sql import (
    BATCH_GROUPS_CTE,
    MINUTE_ROWS_CTE,
    lookback_cutoff_sql,
)
from editstream.reports import dashboard
from editstream.reports.dashboard import ARTICLE_MINUTES, CHART_MINUTES, FEED_SIZE
from editstream.reports.recent import (
    newest_alerts,
    newest_edits,
    recent_article_counts,
    recent_history,
    recent_minute_stats,
)
from editstream.sources.datasets import read_edits
from editstream.store.snapshot import Snapshot
from editstream.store.store import Store


def store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health check status and the number of stored edits."""
    return dashboard.store_health(read_edits(spark, data_dir))


STORE_HEALTH_SQL = "SELECT 'ok' AS status, count(*) AS total_edits_stored FROM edits"


def live_feed(spark: SparkSession, data_dir: str, limit: int = FEED_SIZE) -> DataFrame:
    """Return the most recent edits."""
    return dashboard.live_feed(newest_edits(read_edits(spark, data_dir), limit), limit)


LIVE_FEED_SQL = """
SELECT row_number() OVER (ORDER BY event_time DESC, edit_id DESC)::INT AS place, edit_id,
       event_time, title, wiki, language, user_name, is_bot, is_new_page, delta_bytes, comment
FROM edits QUALIFY place <= 50
"""


def feed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's display labels for every edit."""
    return dashboard.feed_labels(read_edits(spark, data_dir))


FEED_LABELS_SQL = """
SELECT edit_id,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS time_iso,
       strftime(event_time, '%H:%M:%S') AS clock_label,
       CASE WHEN delta_bytes <> 0 THEN printf('%+dB', delta_bytes) ELSE '' END AS delta_label,
       if(is_bot, 'bot', 'human') AS editor_label, if(is_new_page, 'NEW', '') AS badge
FROM edits
"""


def edit_velocity(
    spark: SparkSession, data_dir: str, minutes: int = CHART_MINUTES
) -> DataFrame:
    """Return recent per-minute stats for the velocity chart, oldest first."""
    edits = read_edits(spark, data_dir)
    as_of = latest(edits)
    minute_stats = recent_minute_stats(edits, as_of, minutes)
    return dashboard.edit_velocity(minute_stats, as_of, minutes)


EDIT_VELOCITY_SQL = f"""
WITH {MINUTE_ROWS_CTE}
SELECT * EXCLUDE (top_language) FROM minute_rows WHERE window_start >= {lookback_cutoff_sql(30)}
ORDER BY window_start
"""


def bot_vs_human(
    spark: SparkSession, data_dir: str, minutes: int = CHART_MINUTES
) -> DataFrame:
    """Return recent bot, human, new-page and total edit counts, with the bot percentage."""
    edits = read_edits(spark, data_dir)
    as_of = latest(edits)
    minute_stats = recent_minute_stats(edits, as_of, minutes)
    return dashboard.bot_vs_human(minute_stats, as_of, minutes)


BOT_VS_HUMAN_SQL = f"""
SELECT count(*) FILTER (is_bot) AS bot, count(*) FILTER (NOT is_bot) AS human,
       count(*) FILTER (is_new_page) AS new_pages, count(*) AS total,
       coalesce(floor(bot / nullif(total, 0) * 100 + 0.5), 0)::INT AS bot_percent
FROM edits WHERE date_trunc('minute', event_time) >= {lookback_cutoff_sql(30)}
"""


def editor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human and bot edit counts as two rows for the pie chart."""
    return dashboard.editor_split(bot_vs_human(spark, data_dir))


EDITOR_SPLIT_SQL = f"""
SELECT unnest(['Human', 'Bot']) AS name, unnest([human, bot]) AS value FROM ({BOT_VS_HUMAN_SQL})
"""


def top_articles(
    spark: SparkSession, data_dir: str, minutes: int = ARTICLE_MINUTES, limit: int = 20
) -> DataFrame:
    """Return the most-edited articles in the lookback window, with their spike flag."""
    edits = read_edits(spark, data_dir)
    as_of = latest(edits)
    article_counts = recent_article_counts(edits, as_of, minutes)
    return dashboard.top_articles(article_counts, as_of, minutes, limit)


TOP_ARTICLES_SQL = f"""
WITH {BATCH_GROUPS_CTE}, totals AS (
    SELECT title, wiki, sum(size)::BIGINT AS total_edits, max(size) > 10 AS is_spike
    FROM batch_groups WHERE first_at >= {lookback_cutoff_sql(15)} GROUP BY title, wiki
)
SELECT row_number() OVER (ORDER BY total_edits DESC, title, wiki)::INT AS place, *
FROM totals QUALIFY place <= 20
"""


def active_spikes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest active spike alerts, using the alert log if `data_dir` is a store."""
    if (store := Store(spark, data_dir)).version():
        return dashboard.read(store, "spikes", limit=limit)
    edits = read_edits(spark, data_dir)
    return dashboard.active_spikes(newest_alerts(edits, latest(edits), limit), limit)


ACTIVE_SPIKES_SQL = f"""
WITH {BATCH_GROUPS_CTE}
SELECT row_number() OVER (ORDER BY detected_at DESC, title, wiki, batch_id)::INT AS place,
       detected_at, title, wiki, size AS edits_in_window, NULL::DOUBLE AS spike_ratio,
       true AS is_active
FROM batch_groups WHERE size > 10 QUALIFY place <= 10
"""


def top_languages(
    spark: SparkSession, data_dir: str, minutes: int = CHART_MINUTES
) -> DataFrame:
    """Return the languages with the most edits in the lookback window."""
    edits = read_edits(spark, data_dir)
    return dashboard.top_languages(edits, latest(edits), minutes)


TOP_LANGUAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, language)::INT AS place, language,
       count(*) AS edit_count
FROM edits WHERE event_time >= {lookback_cutoff_sql(30)} GROUP BY language QUALIFY place <= 15
"""


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of all six panels, from one history file listing or a store's rollups."""
    edits = read_edits(spark, data_dir)
    as_of = latest(edits)
    if (store := Store(spark, data_dir)).version():
        return dashboard.read(store, "dashboard", as_of)
    return dashboard.dashboard_snapshot(
        recent_history(edits, as_of, dashboard.PAGE), as_of
    )


ALL_PANELS_SQL = f"""
SELECT 'feed' AS panel, place, title || '|' || wiki AS label, delta_bytes::BIGINT AS amount
FROM ({LIVE_FEED_SQL})
UNION ALL
SELECT 'velocity', row_number() OVER (ORDER BY window_start)::INT,
       strftime(window_start, '%H:%M:%S'), total_edits
FROM ({EDIT_VELOCITY_SQL})
UNION ALL
SELECT 'totals', unnest([1, 2, 3, 4]), unnest(['Total', 'Human', 'Bot', 'New']),
       unnest([total, human, bot, new_pages])
FROM ({BOT_VS_HUMAN_SQL})
UNION ALL
SELECT 'spikes', place, title || '|' || wiki, edits_in_window
FROM ({ACTIVE_SPIKES_SQL})
UNION ALL
SELECT 'articles', place, title || '|' || wiki, total_edits
FROM ({TOP_ARTICLES_SQL})
UNION ALL
SELECT 'languages', place, language, edit_count FROM ({TOP_LANGUAGES_SQL})
"""

DASHBOARD_SNAPSHOT_SQL = f"""
SELECT * FROM ({ALL_PANELS_SQL})
WHERE place <= CASE panel WHEN 'feed' THEN 30 WHEN 'spikes' THEN 5 WHEN 'articles' THEN 15
                          WHEN 'languages' THEN 10 ELSE place END
"""

# Caller-supplied Spark SQL for `Snapshot.sql`, with the named parameter `wiki`.
WIKI_AGAINST_FEED = """
WITH feed AS (
    SELECT window.start AS hour_start, sum(total_edits) AS total_edits,
           max(total_edits) AS peak_minute_edits
    FROM edit_stats_1min GROUP BY window(window_start, '1 hour')
), own_edits AS (
    SELECT window.start AS hour_start, count(*) AS edits
    FROM edits WHERE wiki = :wiki GROUP BY window(event_time, '1 hour')
), own_articles AS (
    SELECT window.start AS hour_start, count(DISTINCT title) AS articles
    FROM top_articles WHERE wiki = :wiki GROUP BY window(window_start, '1 hour')
), own_alerts AS (
    SELECT window.start AS hour_start, count(*) AS alerts
    FROM spikes WHERE wiki = :wiki GROUP BY window(detected_at, '1 hour')
)
SELECT hour_start, total_edits, peak_minute_edits, coalesce(edits, 0) AS wiki_edits,
       coalesce(articles, 0) AS wiki_articles, coalesce(alerts, 0) AS wiki_alerts
FROM feed
LEFT JOIN own_edits USING (hour_start)
LEFT JOIN own_articles USING (hour_start)
LEFT JOIN own_alerts USING (hour_start)
"""


def store_sql_report(
    spark: SparkSession, data_dir: str, wiki: str = "enwiki"
) -> DataFrame:
    """Compare one wiki's hourly activity with the whole feed, using parameterised SQL."""
    return Snapshot.of_history(read_edits(spark, data_dir)).sql(
        WIKI_AGAINST_FEED, {"wiki": wiki}
    )


STORE_SQL_REPORT_SQL = f"""
WITH {MINUTE_ROWS_CTE}, {BATCH_GROUPS_CTE}, hours AS (
    SELECT date_trunc('hour', window_start) AS hour_start, sum(total_edits)::BIGINT AS total_edits,
           max(total_edits) AS peak_minute_edits
    FROM minute_rows GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM edits
        WHERE wiki = 'enwiki' AND date_trunc('hour', event_time) = hour_start) AS wiki_edits,
       (SELECT count(DISTINCT title) FROM batch_groups
        WHERE wiki = 'enwiki' AND date_trunc('hour', first_at) = hour_start) AS wiki_articles,
       (SELECT count(*) FROM batch_groups WHERE wiki = 'enwiki' AND size > 10
        AND date_trunc('hour', detected_at) = hour_start) AS wiki_alerts
FROM hours
"""
