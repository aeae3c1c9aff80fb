"""Streaming join of page creations with subsequent edits to those pages by other users."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from editstream.operators.creations import (
    is_non_creator_edit,
    get_page_creations,
    join_edits_after_creation,
)
from editstream.schema.spec import TableSpec
from editstream.schema.tables import ARTICLE
from editstream.session import cached, run_concurrently
from editstream.store.period import Period
from editstream.store.store import Load, Store
from editstream.streaming.runner import TRIGGER, start_loads

PAGE_EVENTS = TableSpec(
    "page_events",
    """
    edit_id BIGINT, title STRING, wiki STRING, event_time TIMESTAMP, user_name STRING,
    is_bot BOOLEAN, is_new_page BOOLEAN
    """,
    dated_by="event_time",
)

PAGE_CREATIONS = replace(PAGE_EVENTS, name="page_creations")

PAGE_RESPONSES = TableSpec(
    "page_responses",
    """
    title STRING, wiki STRING, created_at TIMESTAMP, creator STRING, responded_at TIMESTAMP,
    responder STRING, responder_is_bot BOOLEAN
    """,
    dated_by="created_at",
)


def responses(
    creation_edits: DataFrame, edits: DataFrame, within: timedelta
) -> DataFrame:
    """Join each page creation in `creation_edits` to its responses in `edits`."""
    return (
        join_edits_after_creation(get_page_creations(creation_edits), edits, within)
        .filter(is_non_creator_edit())
        .select(
            *ARTICLE,
            "created_at",
            "creator",
            col("event_time").alias("responded_at"),
            col("user_name").alias("responder"),
            col("is_bot").alias("responder_is_bot"),
        )
    )


def start_new_page_responses(
    edits: DataFrame,
    store: Store,
    within: timedelta = timedelta(minutes=30),
    trigger: str = TRIGGER,
) -> StreamingQuery:
    """Append each creation-response pair in the batch where the later of its two messages arrives.

    A stream-stream join would have to drop late matches or keep unbounded state, so earlier
    messages are buffered in two tables instead. Each batch reads the few stored creations shortly
    before its edits, and the stored edits shortly after its few creations.
    """

    def write_batch(load: Load, batch: DataFrame) -> None:
        with cached(batch):
            new_creations = batch.filter("is_new_page")
            new_edits = batch.filter("NOT is_new_page")
            lookback = Period.covering(new_edits, "event_time", back=within)
            lookahead = Period.covering(new_creations, "event_time", ahead=within)
            articles = new_creations.select(*ARTICLE).distinct()
            stored_edits = load.stored(PAGE_EVENTS, lookahead).join(
                articles, list(ARTICLE), "left_semi"
            )
            with cached(stored_edits):
                creations = new_creations.unionByName(
                    load.stored(PAGE_CREATIONS, lookback)
                )
                pairs = responses(creations, new_edits, within)
                load.append(
                    PAGE_RESPONSES,
                    pairs.unionByName(responses(new_creations, stored_edits, within)),
                )
            run_concurrently(
                batch.sparkSession,
                lambda: load.append(PAGE_CREATIONS, new_creations),
                lambda: load.append(PAGE_EVENTS, new_edits),
            )

    store.create(PAGE_EVENTS, PAGE_CREATIONS, PAGE_RESPONSES)
    return start_loads(
        edits.select(PAGE_EVENTS.schema.names), store, "responses", write_batch, trigger
    )
