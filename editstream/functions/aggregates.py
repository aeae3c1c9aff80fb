"""Edit aggregations shared by several tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from editstream.functions.fields import coalesce_zero

COUNTERS = ("total_edits", "bot_edits", "human_edits", "new_pages")


def edit_counters() -> list[Column]:
    """Return the four additive counters. A null `is_bot` counts as neither bot nor human."""
    return [
        count("*").alias("total_edits"),
        count_if("is_bot").alias("bot_edits"),
        count_if(~col("is_bot")).alias("human_edits"),
        count_if("is_new_page").alias("new_pages"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and replacing a null sum with 0."""
    return [coalesce_zero(F.sum(column)).alias(column) for column in columns]


def net_bytes() -> Column:
    return coalesce_zero(F.sum("delta_bytes")).alias("net_bytes")
