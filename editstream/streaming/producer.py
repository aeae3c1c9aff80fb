"""Producer job that parses raw feed frames and publishes article edits to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from editstream.sources.feed import normalize_changes
from editstream.sources.topic import Topic, to_messages
from editstream.streaming.runner import TRIGGER, start


def start_producer(
    frames: DataFrame, topic: Topic, checkpoint_path: str, trigger: str = TRIGGER
) -> StreamingQuery:
    """Publish the article edits in a stream of frames, filtering out all other frames.

    Each batch's count appears in the query's progress as the observed metric `producer`.
    """
    messages = to_messages(
        normalize_changes(frames), offset="frame_id", appended_at="received_at"
    )
    observed = messages.observe("producer", count(lit(1)).alias("published"))
    return start(
        frames.sparkSession, topic.publisher(observed), checkpoint_path, trigger
    )
