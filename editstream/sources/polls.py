"""Parse landed responses from the recent-changes poller into edit records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    to_json,
    transform,
    when,
)

from editstream.functions import fields
from editstream.operators.merges import first_per_key
from editstream.schema.tables import make_edit_id
from editstream.sources.documents import with_json_object

PAGE_SCHEMA = (
    "poll_id BIGINT, lang STRING, polled_at TIMESTAMP, status INT, body STRING"
)

# `flags` is a string or an array of strings; an array is read as a JSON string.
CHANGE_FIELDS = """
    type STRING, title STRING, user STRING, flags STRING, oldlen INT, newlen INT, comment STRING,
    timestamp STRING
"""
BODY_FIELDS = f"query STRUCT<recentchanges ARRAY<STRUCT<{CHANGE_FIELDS}>>>"

# Maximum number of changes per response, and maximum stored length of a polled comment.
PAGE_SIZE = 50
MAX_COMMENT_LENGTH = 500

# Deduplication key for changes across overlapping pages, and the sort order of their occurrences.
CHANGE_KEY = ("lang", "title", "change_timestamp")
OCCURRENCE_ORDER = ("polled_at", "poll_id", "list_position")


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-wiki responses, tagging each with its wiki's language."""
    tagged_dfs = (pages.withColumn("lang", lit(lang)) for lang, pages in feeds.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response into one row with a `changes` array, which is null if the poll failed.

    A non-object element keeps its position as a change with no field values. It makes typed
    parsing fail for the whole array, so only the affected pages are reparsed element by element.
    """

    def parse_change(item: Column) -> Column:
        item_json = to_json(item)
        return from_json(when(item_json.startswith("{"), item_json), CHANGE_FIELDS)

    body = when(col("status") == 200, col("body"))
    items = from_json(
        body, "query STRUCT<recentchanges ARRAY<VARIANT>>"
    ).query.recentchanges
    has_type_mismatch = col("response").isNotNull() & col("response_has_misfit")
    changes = coalesce(
        "response.query.recentchanges",
        when(has_type_mismatch, transform(items, parse_change)),
    )
    parsed_df = with_json_object(pages, "response", body, BODY_FIELDS)
    return parsed_df.select("poll_id", "lang", "polled_at", changes.alias("changes"))


def explode_pages(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per occurrence of a change, without normalizing values."""
    change = col("change")
    return parsed_df.select(
        "poll_id",
        "lang",
        "polled_at",
        posexplode("changes").alias("list_position", "change"),
    ).select(
        "poll_id",
        "list_position",
        "lang",
        "polled_at",
        change["type"].alias("change_type"),
        change["title"].alias("title"),
        change["user"].alias("user_name"),
        change["oldlen"].alias("oldlen"),
        change["newlen"].alias("newlen"),
        change["comment"].alias("comment"),
        change["timestamp"].alias("change_timestamp"),
        fields.has_bot_flag(change["flags"]).alias("is_bot"),
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate responses by `poll_id`."""
    return pages.dropDuplicates(["poll_id"])


def extract_changes(pages: DataFrame) -> DataFrame:
    """Extract all change occurrences from a batch or stream of responses, skipping failed polls."""
    return explode_pages(parse_pages(pages))


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the first occurrence of each change. Duplicate responses add no rows."""
    return first_per_key(changes, CHANGE_KEY, OCCURRENCE_ORDER)


def normalize_polled(
    changes: DataFrame, comment_length: int = MAX_COMMENT_LENGTH
) -> DataFrame:
    """Map changes to the edit table schema, with one batch per poll, timestamped by `polled_at`."""
    return changes.select(
        make_edit_id("poll_id", "list_position").alias("edit_id"),
        col("poll_id").alias("batch_id"),
        col("polled_at").alias("ingested_at"),
        col("polled_at").alias("event_time"),
        fields.coalesce_empty("title").alias("title"),
        fields.language_to_wiki("lang").alias("wiki"),
        col("lang").alias("language"),
        fields.coalesce_empty("user_name").alias("user_name"),
        "is_bot",
        fields.is_new_page(col("change_type")).alias("is_new_page"),
        fields.byte_delta("newlen", "oldlen").alias("delta_bytes"),
        fields.truncate_comment("comment", comment_length).alias("comment"),
        "poll_id",
        "list_position",
        "change_timestamp",
    )
