"""Streaming deduplication of polled changes, with state bounded by a watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from editstream.functions.fields import coalesce_empty
from editstream.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    parse_time,
)
from editstream.operators.columns import with_column_evaluated_once
from editstream.sources.polls import extract_changes
from editstream.streaming.runner import TRIGGER, start

CHANGE_SCHEMA = "lang STRING, title STRING, change_time TIMESTAMP"


def distinct_changes(pages: DataFrame, horizon: timedelta = HOUR) -> DataFrame:
    """Return a deduplicated stream of the changes polled within `horizon` of their event time.

    A valid change can be up to `horizon` ahead of or behind its poll time. The watermark delay is
    just over twice `horizon`, so no valid change is dropped as late.
    """
    changes = with_column_evaluated_once(
        extract_changes(pages), "change_time", parse_time(col("change_timestamp"))
    )
    return (
        changes.filter(
            F.abs(micros_between("change_time", "polled_at")) <= to_micros(horizon)
        )
        .select("lang", coalesce_empty("title").alias("title"), "change_time")
        .withWatermark("change_time", f"{2 * horizon // SECOND + 1} seconds")
        .dropDuplicates()
    )


def start_distinct_changes(
    pages: DataFrame,
    folder: str,
    checkpoint_path: str,
    horizon: timedelta = HOUR,
    trigger: str = TRIGGER,
) -> StreamingQuery:
    """Append deduplicated changes to `folder` as Parquet."""
    writer = (
        distinct_changes(pages, horizon)
        .writeStream.format("parquet")
        .option("path", folder)
    )
    return start(pages.sparkSession, writer, checkpoint_path, trigger)
