"""End-to-end pipeline: producer, topic ingest and the dashboard's article list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from editstream.reports import dashboard
from editstream.sources.topic import Topic
from editstream.store.store import Store
from editstream.streaming.producer import start_producer
from editstream.streaming.runner import AVAILABLE_NOW
from editstream.streaming.topic_ingest import start_topic_ingest


def catch_up(
    frames: DataFrame, topic: Topic, store: Store, as_of: datetime | None = None
) -> DataFrame:
    """Publish and ingest all available frames, then return the most-edited articles.

    Both jobs checkpoint to the store, so subsequent calls process only new frames.
    """
    checkpoint_path = store.checkpoint_path("producer")
    start_producer(frames, topic, checkpoint_path, AVAILABLE_NOW).awaitTermination()
    start_topic_ingest(
        topic.stream(store.spark), store, AVAILABLE_NOW
    ).awaitTermination()
    return dashboard.read(store, "articles", as_of)
