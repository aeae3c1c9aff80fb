"""Specs for the four dashboard tables and their source-specific extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    raise_error,
    try_multiply,
    when,
)

from editstream.schema.spec import TableSpec

# Articles need a composite key because the same title can occur on multiple wikis.
ARTICLE = ("title", "wiki")

# Edit payload columns, excluding ingestion metadata.
EDIT_FIELDS = (
    "event_time",
    "title",
    "wiki",
    "language",
    "user_name",
    "is_bot",
    "is_new_page",
    "delta_bytes",
    "comment",
    "server_url",
    "namespace",
)

EDITS = TableSpec(
    "edits",
    """
    edit_id BIGINT NOT NULL, batch_id BIGINT NOT NULL, ingested_at TIMESTAMP NOT NULL,
    event_time TIMESTAMP NOT NULL, title STRING NOT NULL, wiki STRING NOT NULL,
    language STRING NOT NULL, user_name STRING, is_bot BOOLEAN NOT NULL,
    is_new_page BOOLEAN NOT NULL, delta_bytes INT, comment STRING, server_url STRING, namespace INT
    """,
    dated_by="event_time",
    date_column="event_date",
    defaults={
        "ingested_at": current_timestamp,
        "is_bot": False,
        "is_new_page": False,
        "namespace": 0,
    },
)

MINUTE_STATS = TableSpec(
    "edit_stats_1min",
    """
    window_start TIMESTAMP NOT NULL, total_edits BIGINT NOT NULL, bot_edits BIGINT NOT NULL,
    human_edits BIGINT NOT NULL, new_pages BIGINT NOT NULL, unique_editors BIGINT NOT NULL,
    top_language STRING
    """,
    dated_by="window_start",
    keys=("window_start",),
    defaults=dict.fromkeys(
        ("total_edits", "bot_edits", "human_edits", "new_pages", "unique_editors"), 0
    ),
)

# One row per article and batch. `counted_at` is when the batch ran, `window_start` its first edit.
ARTICLE_COUNTS = TableSpec(
    "top_articles",
    """
    batch_id BIGINT NOT NULL, counted_at TIMESTAMP NOT NULL, title STRING NOT NULL,
    wiki STRING NOT NULL, window_start TIMESTAMP NOT NULL, window_minutes INT NOT NULL,
    edit_count BIGINT NOT NULL, is_spike BOOLEAN NOT NULL
    """,
    dated_by="counted_at",
    keys=("batch_id", "counted_at", *ARTICLE),
    defaults={"window_minutes": 5, "is_spike": False},
    shown_by="window_start",
)

SPIKES = TableSpec(
    "spikes",
    """
    batch_id BIGINT NOT NULL, detected_at TIMESTAMP NOT NULL, title STRING NOT NULL,
    wiki STRING NOT NULL, edits_in_window BIGINT NOT NULL, baseline_avg DOUBLE,
    spike_ratio DOUBLE, is_active BOOLEAN NOT NULL
    """,
    dated_by="detected_at",
    keys=("batch_id", "detected_at", *ARTICLE),
    defaults={"detected_at": current_timestamp, "is_active": True},
)

DASHBOARD_TABLES = (EDITS, MINUTE_STATS, ARTICLE_COUNTS, SPIKES)

TOPIC_EDITS = EDITS.with_columns(
    "topic_partition BIGINT, topic_offset BIGINT, batch_start TIMESTAMP"
)
POLL_EDITS = EDITS.with_columns("poll_id BIGINT, list_position INT")

# Track the source position of each minute's first edit, which determines the minute's language.
LIVE_MINUTE_STATS = MINUTE_STATS.with_columns("first_arrival ARRAY<BIGINT>")

QUARANTINE = TableSpec(
    "quarantine",
    """
    topic_partition BIGINT NOT NULL, topic_offset BIGINT NOT NULL, appended_at TIMESTAMP NOT NULL,
    reason STRING NOT NULL, value BINARY
    """,
    dated_by="appended_at",
)

MAX_ID_SLOTS = 4096


def make_edit_id(sequence_col: str, slot_col: str) -> Column:
    """Build an edit ID from a source position: (offset, partition) or (poll ID, list position).

    Supports 4,096 slots and sequence numbers within 2^51 of zero. Out-of-range positions raise an
    error because their IDs would collide.
    """
    base_id = try_multiply(col(sequence_col).cast("bigint"), lit(MAX_ID_SLOTS))
    edit_id = when(col(slot_col).between(0, MAX_ID_SLOTS - 1), base_id + col(slot_col))
    error_message = format_string(
        f"no edit id for {sequence_col} %d and {slot_col} %d", sequence_col, slot_col
    )
    return coalesce(edit_id, raise_error(error_message))
