"""Latest-timestamp lookups and lookback filters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from editstream.functions.times import EPOCH, MICROSECOND, get_cutoff_time


def collect_timestamps(rows: DataFrame, *aggregates: Column) -> list[datetime | None]:
    """Collect timestamp aggregates as UTC datetimes, so filters using them can be pushed down."""
    epoch_micros = rows.agg(*map(unix_micros, aggregates)).first()
    return [
        None if micros is None else EPOCH + micros * MICROSECOND
        for micros in epoch_micros
    ]


def latest(rows: DataFrame, time_col: str = "ingested_at") -> datetime | None:
    """Return the maximum of `time_col`, which serves as the current time for a static dataset."""
    return collect_timestamps(rows, F.max(time_col))[0]


def filter_by_lookback(
    rows: DataFrame, time_col: str, minutes: float, as_of: datetime | None
) -> DataFrame:
    """Keep rows with `time_col` at or after `as_of` minus `minutes`. There is no upper bound."""
    return rows.filter(col(time_col) >= get_cutoff_time(as_of, minutes))
