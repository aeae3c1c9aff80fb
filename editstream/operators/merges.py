"""DataFrame equivalents of SQL `ON CONFLICT` clauses.

`upsert_add` and `insert_ignore` return only the rows to write, so their cost scales with the
delta. `Load.upsert` applies those rows to a stored table, replacing rows with matching keys.
Like primary keys, merge keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from editstream.functions.fields import coalesce_zero


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`. Each task deduplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def unseen(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the much larger `existing`, using a null-safe anti join.

    `existing` is first semi-joined to `rows`, which avoids shuffling it when `rows` is small.
    """
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    existing_keys = existing.select(*(col(key).alias(f"_{key}") for key in keys))
    return rows.join(
        existing_keys.join(rows, join_condition, "left_semi"),
        join_condition,
        "left_anti",
    )


def upsert_add(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    counter_cols: Sequence[str],
    updates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `delta` with its `counter_cols` incremented by the matching values in `target`.

    `delta` must have one row per key. `updates` sets additional columns; its expressions can
    reference the matching target row, if any, through the `stored` struct.
    """
    stored = target.select(*keys, struct(*target.drop(*keys).columns).alias("stored"))
    totals = {
        name: col(name) + coalesce_zero(f"stored.{name}") for name in counter_cols
    }
    joined = delta.join(stored, list(keys), "left")
    return joined.withColumns(totals | dict(updates or {})).drop("stored")


def insert_ignore(
    target: DataFrame, delta: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of `delta` by `order` for each key not already in `target`."""
    return first_per_key(delta, keys, order).join(target, list(keys), "left_anti")
