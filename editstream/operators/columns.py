"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. Wrapping the
    expression in a generator blocks this predicate pushdown.
    """
    return rows.withColumn(col_name, explode(array(expr)))
