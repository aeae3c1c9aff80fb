"""Page creation events and a range join to their subsequent edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from editstream.functions.fields import normalize_editor_name
from editstream.functions.times import (
    add_interval,
    time_bucket_index,
    time_buckets_between,
)
from editstream.operators.skew import salted_join
from editstream.schema.tables import ARTICLE


def get_page_creations(edits: DataFrame) -> DataFrame:
    return edits.filter("is_new_page").select(
        *ARTICLE,
        col("event_time").alias("created_at"),
        col("user_name").alias("creator"),
        col("is_bot").alias("created_by_bot"),
    )


def join_edits_after_creation(
    creations: DataFrame, edits: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each creation to the article's other edits made up to `max_delay` after `created_at`.

    The join key includes a time bucket, so each creation is only compared with edits close in time.
    """
    window_end = add_interval("created_at", max_delay)
    bucketed_creations = creations.withColumn(
        "slot", explode(time_buckets_between("created_at", window_end, max_delay))
    )
    bucketed_edits = edits.filter(~col("is_new_page")).withColumn(
        "slot", time_bucket_index("event_time", max_delay)
    )
    in_window = col("event_time").between(col("created_at"), window_end)
    return (
        salted_join(bucketed_edits, bucketed_creations, [*ARTICLE, "slot"])
        .filter(in_window)
        .drop("slot")
    )


def is_non_creator_edit() -> Column:
    """Check whether an edit joined to a creation is by a named editor other than `creator`."""
    return normalize_editor_name().isNotNull() & ~col("user_name").eqNullSafe(
        col("creator")
    )
