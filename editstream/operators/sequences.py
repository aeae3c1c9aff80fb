"""Skew-resistant window functions that spread hot keys across tasks.

A window partitioned by article or editor sorts each key's rows in a single task. This module
instead divides a key's rows into contiguous ranges, called splits. Window functions run within
each split, and state from earlier splits is carried over using one summary row per split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    sort_array,
    struct,
    when,
)

from editstream.functions.fields import coalesce_zero
from editstream.operators.columns import with_column_evaluated_once
from editstream.operators.skew import describe_hot_keys

_SPLIT_ID_COLUMN = "_piece"


@dataclass(frozen=True)
class KeyedSequences:
    """Rows grouped into sequences by `keys` and ordered by `order`. Neither may contain nulls."""

    pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def cut_by(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], piece: Column
    ) -> KeyedSequences:
        """Split every key using `piece` as the split id, which must be non-decreasing in `order`."""
        return cls(rows.withColumn(_SPLIT_ID_COLUMN, piece), keys, order)

    @classmethod
    def balanced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedSequences:
        """Split only the hot keys, whose row counts exceed the target split size."""

        def find_split_boundaries(
            sample: DataFrame, samples_per_split: int
        ) -> DataFrame:
            row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            return (
                sample.withColumn("_position", row_number)
                .filter(col("_position") % samples_per_split == 0)
                .groupBy(*keys)
                .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
            )

        boundaries = describe_hot_keys(
            rows.select(*keys, *order), find_split_boundaries
        )
        if boundaries is None:
            return cls(rows, keys, order)
        spark = rows.sparkSession
        max_boundaries = max(
            len(key_boundaries) for key_boundaries in boundaries["_cuts"]
        )
        with_boundaries = rows.join(
            broadcast(spark.createDataFrame(boundaries)), list(keys), "left"
        )
        return cls(
            _assign_split_ids(with_boundaries, struct(*order), max_boundaries),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(_SPLIT_ID_COLUMN)

    def with_previous(self, *columns: str) -> KeyedSequences:
        """Add `previous`, a struct of the preceding row's ordering columns and `columns`.

        It is null for the first row of each key.
        """
        row_struct = struct(*self.order, *columns)
        rows = self.pieces.withColumn(
            "previous", lag(row_struct).over(self._within_piece())
        )
        if self._is_cut():
            rows = self._with_carry(
                rows, F.max(row_struct), lag("_summary").over(self._over_pieces())
            )
            rows = rows.withColumn("previous", coalesce("previous", "_carry")).drop(
                "_carry"
            )
        return replace(self, pieces=rows)

    def with_running_total(
        self, output_col: str, value: Column | str
    ) -> KeyedSequences:
        """Add the cumulative sum of `value` through the current row, including ties."""
        return self._accumulated(
            output_col, value, F.sum, col(output_col) + coalesce_zero("_carry")
        )

    def with_running_maximum(
        self, output_col: str, value: Column | str
    ) -> KeyedSequences:
        """Add the cumulative maximum of `value` through the current row, including ties."""
        return self._accumulated(
            output_col, value, F.max, greatest(output_col, "_carry")
        )

    def _accumulated(
        self,
        output_col: str,
        value: Column | str,
        agg_func: Callable[..., Column],
        merge_expr: Column,
    ) -> KeyedSequences:
        rows = self.pieces.withColumn(
            output_col, agg_func(value).over(self._within_piece())
        )
        if self._is_cut():
            preceding_splits = self._over_pieces().rowsBetween(
                Window.unboundedPreceding, -1
            )
            rows = self._with_carry(
                rows, agg_func(value), agg_func("_summary").over(preceding_splits)
            )
            rows = rows.withColumn(output_col, merge_expr).drop("_carry")
        return replace(self, pieces=rows)

    def _is_cut(self) -> bool:
        return _SPLIT_ID_COLUMN in self.pieces.columns

    def _within_piece(self) -> WindowSpec:
        partition_cols = [*self.keys, _SPLIT_ID_COLUMN] if self._is_cut() else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _over_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SPLIT_ID_COLUMN)

    def _with_carry(
        self, rows: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Add `_carry`, the value carried over from the summaries of the key's earlier splits."""
        carry_by_split = (
            self.pieces.filter(col(_SPLIT_ID_COLUMN).isNotNull())
            .groupBy(*self.keys, _SPLIT_ID_COLUMN)
            .agg(summary_expr.alias("_summary"))
            .select(*self.keys, _SPLIT_ID_COLUMN, carry_expr.alias("_carry"))
        )
        return rows.join(carry_by_split, [*self.keys, _SPLIT_ID_COLUMN], "left")


def _assign_split_ids(
    rows: DataFrame, sort_key: Column, max_boundaries: int
) -> DataFrame:
    """Assign split ids by binary search over the boundaries in `_cuts`. Unsplit keys get null."""
    split_id = col("_passed")
    rows = rows.withColumn("_passed", when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = split_id + 2**bit
        reaches_boundary = get("_cuts", candidate_id - 1) <= sort_key
        rows = rows.withColumn(
            "_passed", when(reaches_boundary, candidate_id).otherwise(split_id)
        )
    return with_column_evaluated_once(
        rows.drop("_cuts"), _SPLIT_ID_COLUMN, split_id
    ).drop("_passed")
