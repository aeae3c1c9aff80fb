"""A Parquet table partitioned as `<date>/version=<n>`, with each file sorted by time.

Every load writes only its own version partitions. Retrying a load therefore overwrites only its
own files and never removes files that readers depend on. In a keyed table, a row supersedes rows
with the same key in lower versions.

A compacted partition `version=<n>_<m>` covers versions m through n of its date. Readers of version
n or later use it instead of its source partitions; readers of earlier versions ignore it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    lit,
    spark_partition_id,
    substring_index,
    when,
)

from editstream.files import StoragePath
from editstream.functions.times import EPOCH, to_utc_date, truncate_to_hour
from editstream.operators.merges import first_per_key
from editstream.schema.spec import TableSpec
from editstream.session import apply_required_settings
from editstream.store.period import ALL_TIME, Period, epoch_day

VERSION = "version"
REMOVED = "is_removed"

# Marker file in a compacted partition, indicating that its source partitions are gone.
SOURCES_RETIRED = "_sources_retired"

# Parquet skips data by page, so this is the minimum that a one-minute lookup reads from a file.
PAGE_ROWS = 2000

_DEFINITION = "_table.json"
_AHEAD = "_ahead"


class VersionExpiredError(RuntimeError):
    """The requested version was compacted and its retention period has passed."""


class Partition(NamedTuple):
    """A version partition within one date, and the version range it covers."""

    name: str
    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> Partition:
        last, _, first = name.partition("_")
        return cls(name, int(first or last), int(last))

    @classmethod
    def spanning(cls, first: int, last: int) -> Partition:
        return cls(f"{last}_{first}", first, last)


class Table:
    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.location = StoragePath(spark, path)
        self.spec = spec

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Table | None:
        """Open the table at `path` using its stored spec, or return None if it does not exist."""
        spec_path = StoragePath(spark, f"{path}/{_DEFINITION}")
        if not spec_path.exists():
            return None
        return cls(spark, path, TableSpec.from_json(spec_path.read_text()))

    def create(self) -> None:
        """Create the table if it does not exist; raise if the existing table is missing columns."""
        existing = Table.existing(self.spark, self.location.path)
        if existing is None:
            (self.location / _DEFINITION).write_text(self.spec.to_json())
        elif set(self.spec.schema.names) - set(existing.spec.schema.names):
            raise ValueError(f"{self.location.path} exists with other columns")

    def folder(self, date: str, partition: Partition | None = None) -> StoragePath:
        name = f"{self.spec.date_column}={date}"
        return self.location / (
            name if partition is None else f"{name}/{VERSION}={partition.name}"
        )

    def dates(self, period: Period = ALL_TIME) -> list[str]:
        """List the partition dates within `period`, oldest first."""
        dates = _list_partition_values(self.location, self.spec.date_column)
        return sorted(filter(period.has_date, dates), key=epoch_day)

    def dates_showing(self, period: Period) -> list[str]:
        """List the dates that may contain a row with `shown_by` in the open-ended `period`."""
        markers = (name.split("_") for name in (self.location / _AHEAD).names())
        earlier_dates = {
            date for shown_date, date in markers if period.has_date(shown_date)
        }
        return sorted(earlier_dates.union(self.dates(period)))

    def all_parts(self, date: str) -> list[Partition]:
        return list(
            map(Partition.parse, _list_partition_values(self.folder(date), VERSION))
        )

    def parts(
        self, date: str, after: float = -inf, up_to: float = inf
    ) -> list[Partition]:
        """Return the fewest partitions of `date` that cover a version range, newest first."""
        selected = []
        for partition in sorted(
            self.all_parts(date), key=lambda p: (-p.last, p.first, -len(p.name))
        ):
            if partition.last <= after or partition.first > up_to:
                continue
            if partition.first > after and partition.last <= up_to:
                selected.append(partition)
                up_to = partition.first - 1
            elif (self.folder(date, partition) / SOURCES_RETIRED).exists():
                raise VersionExpiredError(self.folder(date, partition).path)
        return selected

    def file_count(self, date: str) -> int:
        return sum(self.folder(date, p).count("*.parquet") for p in self.parts(date))

    def read(
        self,
        period: Period = ALL_TIME,
        up_to: float = inf,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows within `period` as of version `up_to`, listing only matching dates' files.

        If given, `keys` filters the rows. It holds distinct values of a subset of the key columns.
        """
        df = self.read_dates(self.dates(period), up_to=up_to, keys=keys)
        return df.filter(period.holds(self.spec.dated_by)) if self.spec.dated_by else df

    def read_dates(
        self,
        dates: Sequence[str],
        after: float = -inf,
        up_to: float = inf,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a version range of `dates`, excluding rows superseded or deleted within it."""
        partitions = {date: self.parts(date, after, up_to) for date in dates}
        return self.net_effect(partitions, keys).filter(~col(REMOVED)).drop(REMOVED)

    def period_with(
        self, condition: Column, within: Period, up_to: float = inf
    ) -> Period:
        """Return the period covering all row versions matching `condition`, using a pruned scan."""
        partitions = {
            date: self.parts(date, up_to=up_to) for date in self.dates(within)
        }
        return Period.covering(
            self._scan(partitions).filter(condition), self.spec.dated_by
        )

    def net_effect(
        self,
        partitions: Mapping[str, Sequence[Partition]],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the given partitions of each date on read; `is_removed` marks deleted keys.

        Only dates with multiple partitions are deduplicated to the latest row per key.
        """

        def scan_dates(dates: Sequence[str]) -> DataFrame:
            df = self._scan({date: partitions[date] for date in dates})
            return df if keys is None else df.join(keys, keys.columns, "left_semi")

        spec = self.spec
        dates_to_merge = [
            date for date in partitions if spec.keys and len(partitions[date]) > 1
        ]
        df = scan_dates([date for date in partitions if date not in dates_to_merge])
        if dates_to_merge:
            version = substring_index(VERSION, "_", 1).cast("bigint")
            newest_first = (version.desc(), asc(REMOVED))
            df = df.union(
                first_per_key(scan_dates(dates_to_merge), spec.keys, newest_first)
            )
        is_removed = col(REMOVED) if spec.keys else lit(False)
        return df.select(*spec.schema.names, is_removed.alias(REMOVED))

    def written_as(self, version: int | str) -> DataFrame:
        """Read the rows written as `version`, even if that load has not been committed."""
        paths = self.location.glob(f"{self.spec.date_column}=*/{VERSION}={version}")
        df = self._scan_folders(paths).filter(f"{REMOVED} IS NOT TRUE")
        return df.select(self.spec.schema.names)

    def _scan(self, partitions: Mapping[str, Sequence[Partition]]) -> DataFrame:
        return self._scan_folders(
            [self.folder(d, p).path for d in partitions for p in partitions[d]]
        )

    def _scan_folders(self, paths: Sequence[str]) -> DataFrame:
        spec = self.spec
        schema = f"{spec.columns}, {REMOVED} BOOLEAN, {spec.date_column} DATE, {VERSION} STRING"
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths)

    def write(
        self,
        rows: DataFrame,
        version: int | str | Column,
        removed: DataFrame | None = None,
        distribute: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write `rows` as `version`. Keys in `removed` are deleted unless they are also in `rows`.

        If given, `distribute` repartitions the rows after the partition columns are added.
        """
        spec = self.spec
        rows = spec.shape(rows)
        if spec.keys:
            rows = rows.withColumn(REMOVED, lit(False))
        if removed is not None:
            tombstones = spec.shape(removed.select(*spec.keys)).withColumn(
                REMOVED, lit(True)
            )
            rows = rows.unionByName(tombstones)
        date = to_utc_date(spec.dated_by or lit(EPOCH))
        # Spark may optimize away the sort below if it detects a constant partition column.
        non_foldable_version = when(spark_partition_id() >= 0, version)
        rows = rows.withColumns({spec.date_column: date, VERSION: non_foldable_version})
        rows = (distribute or self._by_hour)(rows).sortWithinPartitions(
            spec.date_column,
            VERSION,
            *([spec.dated_by] if spec.dated_by else spec.keys),
        )
        apply_required_settings(rows.sparkSession)
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        rows.write.options(**options).parquet(
            self.location.path,
            mode="overwrite",
            partitionBy=[spec.date_column, VERSION],
        )

    def note_rows_ahead(self, version: int | str) -> None:
        """Mark the dates where `version` has rows with a later `shown_by` date, for `dates_showing`."""
        shown_date = to_utc_date(self.spec.shown_by)
        partition_date = to_utc_date(self.spec.dated_by)
        by_date = (
            self.written_as(version)
            .filter(shown_date > partition_date)
            .groupBy(partition_date.alias("stored"))
        )
        for _, marker in by_date.agg(
            concat_ws("_", F.max(shown_date), "stored")
        ).collect():
            (self.location / _AHEAD / marker).make_folder()

    def _by_hour(self, rows: DataFrame) -> DataFrame:
        """Rebalance by hour to avoid every task writing a small file to every date partition.

        Relies on AQE to coalesce small partitions and split skewed ones, so is a no-op without it.
        """
        aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if not (aqe_enabled and self.spec.dated_by):
            return rows
        with_hour = rows.withColumn("_hour", truncate_to_hour(self.spec.dated_by))
        return with_hour.hint("rebalance", "_hour").drop("_hour")


def _list_partition_values(folder: StoragePath, column: str) -> list[str]:
    prefix = f"{column}="
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]
