"""Queries over the raw change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.operators.recency import latest
from editstream.plans.shared_sql import (
    FRAME_OUTCOMES_CTE,
    PUBLISHED_CTE,
    data_lines,
    parse_iso_timestamp_sql,
)
from editstream.reports import ingest
from editstream.session import create_work_dir
from editstream.sources import feed
from editstream.sources.datasets import read_dataset, read_for_parsing, stream_dataset
from editstream.sources.topic import FolderTopic, parse_records
from editstream.store.store import Store
from editstream.streaming.producer import start_producer
from editstream.streaming.runner import AVAILABLE_NOW
from editstream.streaming.system import catch_up


def feed_capture_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frames to capture text files, then read them back and extract the payloads."""
    capture_dir = create_work_dir(spark, "capture")
    feed.write_capture(read_dataset(spark, data_dir, "feed_frames"), capture_dir)
    return feed.extract_payloads(feed.read_capture(spark, capture_dir))


FEED_CAPTURE_SCAN_SQL = f"""
WITH captured AS (SELECT unnest(string_split(frame, chr(10) || chr(10))) AS event FROM feed_frames)
SELECT array_to_string(lines, chr(10)) AS payload, len(lines)::INT AS data_lines
FROM (SELECT {data_lines("event")} AS lines FROM captured) WHERE payload <> ''
"""


def feed_frame_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by hour and outcome: published, filtered out or malformed."""
    return ingest.feed_frame_outcomes(read_for_parsing(spark, data_dir, "feed_frames"))


FEED_FRAME_OUTCOMES_SQL = f"""
WITH {FRAME_OUTCOMES_CTE}
SELECT date_trunc('hour', received_at) AS hour_start, outcome, count(*) AS frames,
       min(frame_id) AS first_frame_id
FROM frame_outcomes GROUP BY ALL
"""


def normalize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each publishable frame to an edit record, keeping its frame ID for lineage."""
    return feed.normalize_changes(read_for_parsing(spark, data_dir, "feed_frames"))


NORMALIZE_CHANGES_SQL = f"WITH {PUBLISHED_CTE} SELECT * FROM published"


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the feed and return the records read back from the topic."""
    work_dir = create_work_dir(spark, "producer")
    topic = FolderTopic(f"{work_dir}/topic")
    frames = stream_dataset(spark, data_dir, "feed_frames")
    start_producer(
        frames, topic, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return parse_records(topic.read(spark))


FEED_TO_TOPIC_SQL = (
    f"WITH {PUBLISHED_CTE} SELECT * EXCLUDE (frame_id, received_at) FROM published"
)


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed through the topic into a store and return the dashboard's top articles."""
    return catch_up(
        stream_dataset(spark, data_dir, "feed_frames"),
        FolderTopic(create_work_dir(spark, "topic")),
        Store.temporary(spark),
        as_of=latest(read_dataset(spark, data_dir, "feed_frames"), "received_at"),
    )


FEED_TO_DASHBOARD_SQL = f"""
WITH {PUBLISHED_CTE}, timed AS (
    SELECT *, {parse_iso_timestamp_sql("event_time")} AS instant FROM published
), batch_groups AS (
    SELECT title, wiki, count(*) AS size, min(instant) AS first_at FROM timed
    WHERE instant IS NOT NULL AND title IS NOT NULL AND is_bot IS NOT NULL
    GROUP BY title, wiki, time_bucket(INTERVAL 10 SECOND, received_at)
), totals AS (
    SELECT title, wiki, sum(size)::BIGINT AS total_edits, max(size) > 10 AS is_spike
    FROM batch_groups
    WHERE first_at >= (SELECT max(received_at) - INTERVAL 15 MINUTE FROM feed_frames)
    GROUP BY title, wiki
)
SELECT row_number() OVER (ORDER BY total_edits DESC, title, wiki)::INT AS place, *
FROM totals QUALIFY place <= 20
"""
