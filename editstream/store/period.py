"""Time ranges for partition pruning and predicate pushdown on table reads."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, expr, lit, pmod

from editstream.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    to_micros,
    time_bucket_index,
)

# Maximum spans per predicate. Above this the closest spans are merged, which only widens the scan.
MAX_SPANS = 128

_DAY, _MINUTE = to_micros(DAY), to_micros(MINUTE)
_ZERO_DURATION = timedelta(0)

Span = tuple[float, float]


@dataclass(frozen=True)
class Period:
    """Sorted, disjoint spans of epoch microseconds with inclusive bounds."""

    spans: tuple[Span, ...] = ((-inf, inf),)

    @classmethod
    def since(cls, start_time: datetime) -> Period:
        return cls(((to_micros(start_time - EPOCH), inf),))

    @classmethod
    def before(cls, day: date) -> Period:
        return cls(((-inf, to_micros(day - EPOCH.date()) - 1),))

    @classmethod
    def covering(
        cls,
        rows: DataFrame,
        column: str,
        back: timedelta = _ZERO_DURATION,
        ahead: timedelta = _ZERO_DURATION,
    ) -> Period:
        """Build a period from the minute buckets in `rows`, each padded by `back` and `ahead`.

        A late row adds only its own minute, not the time since. Collects one row per distinct hour.
        """
        minute_index = time_bucket_index(column, MINUTE)
        minute_bit = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(minute_index, 60).cast("int")
        )
        hourly_masks = (
            rows.dropna(subset=[column])
            .groupBy(time_bucket_index(column, HOUR))
            .agg(bit_or(minute_bit))
        )
        starts = (
            (hour * 60 + minute) * _MINUTE
            for hour, minute_mask in sorted(hourly_masks.collect())
            for minute in range(60)
            if minute_mask >> minute & 1
        )
        end_offset = to_micros(ahead) + _MINUTE - 1
        return cls(
            _merge_spans(
                (start - to_micros(back), start + end_offset) for start in starts
            )
        )

    def onwards(self) -> Period:
        """Return an open-ended period with the same start as this one."""
        return Period(tuple((start, inf) for start, _ in self.spans[:1]))

    def has_date(self, text: str) -> bool:
        day_start = epoch_day(text) * _DAY
        index = bisect.bisect_left(self.spans, day_start, key=lambda span: span[1])
        return index < len(self.spans) and self.spans[index][0] < day_start + _DAY

    def holds(self, column: str) -> Column:
        """Build a range predicate that lets Parquet skip pages in files sorted by `column`."""
        return self.overlaps(column, column)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the interval from `start_col` to `end_col` overlaps this period."""

        def build_overlap_sql(start: float, end: float) -> str:
            bounds = [(f"{end_col} >=", start), (f"{start_col} <=", end)]
            conditions = [
                f"{prefix} timestamp_micros({bound}L)"
                for prefix, bound in bounds
                if abs(bound) < inf
            ]
            return " AND ".join(conditions) or "true"

        return expr(
            " OR ".join(build_overlap_sql(*span) for span in self.spans) or "false"
        )


def epoch_day(text: str) -> int:
    # Unlike Python's datetime, NumPy's datetime64 supports Spark's full range of years.
    return int(np.datetime64(text, "D").astype(np.int64))


def _merge_spans(sorted_spans: Iterable[Span]) -> Sequence[Span]:
    spans = []
    for start, end in sorted_spans:
        if spans and start <= spans[-1][1] + 1:
            start = spans.pop()[0]
        spans.append((start, end))
    indices_by_gap_desc = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    split_indices = sorted(indices_by_gap_desc[: MAX_SPANS - 1])
    groups = zip([0, *split_indices], [*split_indices, len(spans)]) if spans else ()
    return tuple(
        (spans[start_idx][0], spans[end_idx - 1][1]) for start_idx, end_idx in groups
    )


ALL_TIME = Period()
