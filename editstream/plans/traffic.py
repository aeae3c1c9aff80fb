"""Queries for traffic trends and ingestion metrics over the full edit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.operators import rollups
from editstream.plans.shared_sql import FIVE_MINUTE_START, MINUTE_ROWS_CTE
from editstream.reports import ingest, trends
from editstream.sources.datasets import read_edits


def minute_stats_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute stats by batch, to trace when each minute's data arrived."""
    return rollups.minute_stats(read_edits(spark, data_dir), by=["batch_id"])


MINUTE_STATS_PER_BATCH_SQL = """
SELECT batch_id, date_trunc('minute', event_time) AS window_start, count(*) AS total_edits,
       count(*) FILTER (is_bot) AS bot_edits, count(*) FILTER (NOT is_bot) AS human_edits,
       count(*) FILTER (is_new_page) AS new_pages, count(DISTINCT user_name) AS unique_editors,
       arg_min(language, edit_id) AS top_language
FROM edits GROUP BY 1, 2
"""


def dominant_language_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language with the most edits in each minute, with its share."""
    return trends.dominant_language_per_minute(read_edits(spark, data_dir))


DOMINANT_LANGUAGE_PER_MINUTE_SQL = """
WITH counts AS (
    SELECT date_trunc('minute', event_time) AS window_start, language, count(*) AS size
    FROM edits GROUP BY ALL
)
SELECT window_start, first(language ORDER BY size DESC, language) AS top_language,
       max(size) AS language_edits, sum(size)::BIGINT AS total_edits, count(*) AS languages,
       language_edits / total_edits AS share
FROM counts GROUP BY window_start
"""


def language_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly language breakdown, compared with the same hour of the previous day."""
    return trends.language_share_trend(read_edits(spark, data_dir))


LANGUAGE_SHARE_TREND_SQL = """
WITH counts AS (
    SELECT date_trunc('hour', event_time) AS hour_start, language, count(*) AS size,
           count(*) FILTER (is_bot) AS bots
    FROM edits GROUP BY ALL
)
SELECT c.hour_start, c.language, c.size AS edit_count,
       c.size / sum(c.size) OVER (PARTITION BY c.hour_start) AS share, c.bots / c.size AS bot_share,
       coalesce(b.size, 0) AS day_before_count, c.size / b.size AS growth
FROM counts c
LEFT JOIN counts b ON b.language = c.language AND b.hour_start = c.hour_start - INTERVAL 24 HOUR
"""


def rolling_edit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-minute edit rate and bot share at every minute of history."""
    return trends.rolling_edit_velocity(read_edits(spark, data_dir))


ROLLING_EDIT_VELOCITY_SQL = f"""
WITH {MINUTE_ROWS_CTE}, clock AS (
    SELECT DISTINCT window_start + to_minutes(unnest(range(30))) AS window_start FROM minute_rows
)
SELECT window_start, coalesce(total_edits, 0) AS minute_edits,
       (sum(total_edits) OVER span)::BIGINT AS total_30,
       (sum(bot_edits) OVER span)::BIGINT AS bot_30,
       (sum(human_edits) OVER span)::BIGINT AS human_30,
       (sum(new_pages) OVER span)::BIGINT AS new_pages_30,
       total_30 / 30 AS edits_per_minute, bot_30 / total_30 AS bot_share
FROM clock LEFT JOIN minute_rows USING (window_start)
WHERE window_start <= (SELECT max(event_time) FROM edits)
WINDOW span AS (ORDER BY window_start RANGE INTERVAL 29 MINUTE PRECEDING)
"""


def top_articles_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-edited articles in each 5-minute tumbling window."""
    return trends.top_articles_per_window(read_edits(spark, data_dir))


TOP_ARTICLES_PER_WINDOW_SQL = f"""
WITH counts AS (
    SELECT {FIVE_MINUTE_START} AS window_start, title, wiki, count(*) AS edit_count,
           count(DISTINCT user_name) AS editors
    FROM edits GROUP BY ALL
)
SELECT window_start, row_number() OVER (
           PARTITION BY window_start ORDER BY edit_count DESC, title, wiki)::INT AS place,
       title, wiki, edit_count, editors, edit_count > 10 AS is_spike
FROM counts QUALIFY place <= 20
"""


def top_articles_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top articles per 15-minute window (5-minute slide), with their previous ranks."""
    return trends.top_articles_history(read_edits(spark, data_dir))


TOP_ARTICLES_HISTORY_SQL = f"""
WITH counted_at AS (
    SELECT {FIVE_MINUTE_START} + to_minutes(unnest([5, 10, 15])) AS as_of, title, wiki FROM edits
), lists AS (
    SELECT as_of,
           row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, title, wiki)::INT AS place,
           title, wiki, count(*) AS total_edits
    FROM counted_at GROUP BY as_of, title, wiki QUALIFY place <= 20
)
SELECT l.*, p.place AS previous_place
FROM lists l
LEFT JOIN lists p ON p.title = l.title AND p.wiki = l.wiki AND p.as_of = l.as_of - INTERVAL 5 MINUTE
"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits, editors and articles per day and wiki, with subtotals."""
    return trends.activity_summary(read_edits(spark, data_dir))


ACTIVITY_SUMMARY_SQL = """
SELECT ['date_wiki', 'date', 'wiki', 'all'][grouping(event_date, wiki) + 1] AS level, event_date,
       wiki, count(*) AS total_edits, count(*) FILTER (is_bot) AS bot_edits,
       count(*) FILTER (NOT is_bot) AS human_edits, count(*) FILTER (is_new_page) AS new_pages,
       count(DISTINCT user_name) AS unique_editors, count(DISTINCT (title, wiki)) AS articles,
       coalesce(sum(delta_bytes), 0)::BIGINT AS net_bytes
FROM (SELECT *, event_time::DATE AS event_date FROM edits)
GROUP BY CUBE (event_date, wiki) HAVING total_edits > 0
"""


def adaptive_wiki_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wiki's 5-minute edit counts with a spike-resistant moving baseline."""
    return trends.adaptive_wiki_baseline(read_edits(spark, data_dir))


ADAPTIVE_WIKI_BASELINE_SQL = f"""
WITH RECURSIVE counts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY wiki ORDER BY window_start) AS number
    FROM (SELECT wiki, {FIVE_MINUTE_START} AS window_start, count(*) AS size
          FROM edits GROUP BY ALL)
), rated AS (
    SELECT *, size::DOUBLE AS baseline FROM counts WHERE number = 1
    UNION ALL
    SELECT c.*, (0.9 * r.baseline + 0.1 * least(r.size, 3 * r.baseline + 1))
                * pow(0.9, (epoch(c.window_start) - epoch(r.window_start)) / 300 - 1)
    FROM rated r JOIN counts c ON c.wiki = r.wiki AND c.number = r.number + 1
)
SELECT wiki, window_start, size AS edits, baseline, size / greatest(baseline, 1) AS ratio FROM rated
"""


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested edits per batch and wiki, with running totals."""
    return ingest.ingest_metrics(read_edits(spark, data_dir))


INGEST_METRICS_SQL = """
SELECT batch_id, wiki, count(*) AS edits,
       sum(count(*)) OVER (PARTITION BY batch_id)::BIGINT AS batch_edits,
       sum(count(*)) OVER (ORDER BY batch_id)::BIGINT AS running_total,
       sum(count(*)) OVER (PARTITION BY wiki ORDER BY batch_id)::BIGINT AS wiki_running_total
FROM edits GROUP BY batch_id, wiki
"""


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion latency stats per wiki and day."""
    return ingest.ingest_lateness(read_edits(spark, data_dir))


INGEST_LATENESS_SQL = """
SELECT wiki, ingested_at::DATE AS ingest_date, count(*) AS edits,
       count(*) FILTER (delay < 0) AS future_edits,
       count(*) FILTER (delay > 60000000) AS over_1_minute,
       count(*) FILTER (delay > 3600000000) AS over_1_hour,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_us,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_us, max(delay) AS max_us
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(event_time) AS delay FROM edits) GROUP BY 1, 2
"""


def ingest_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion gaps; the recovered edit count distinguishes a stall from an outage."""
    return ingest.ingest_gaps(read_edits(spark, data_dir))


INGEST_SILENCES_SQL = """
WITH arrivals AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS silent_from, ingested_at AS resumed_at,
           (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
           count(*) AS resume_edits
    FROM edits GROUP BY ingested_at
)
SELECT *, (SELECT count(*) FROM edits WHERE event_time > silent_from AND event_time < resumed_at
           AND ingested_at >= resumed_at) AS recovered_edits
FROM arrivals WHERE resumed_at > silent_from + INTERVAL 60 SECOND
"""
