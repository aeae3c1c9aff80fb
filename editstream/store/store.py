"""A directory of tables that are updated atomically, one named load at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from editstream.files import StoragePath
from editstream.operators.merges import upsert_add
from editstream.schema.spec import TableSpec
from editstream.session import create_work_dir
from editstream.store.period import ALL_TIME, Period
from editstream.store.table import Partition, Table


class UnfinishedLoadError(RuntimeError):
    """Raised when another load is in progress, or was interrupted and must be retried first."""


class _LoadMarker(NamedTuple):
    """An empty marker file under `_loads` whose name encodes a load and its commit status."""

    version: int
    name: str
    finished: bool

    @classmethod
    def parse(cls, file_name: str) -> _LoadMarker:
        version, _, rest = file_name.partition(".")
        name, _, state = rest.rpartition(".")
        return cls(int(version), name, state == "done")

    @property
    def file_name(self) -> str:
        return f"{self.version:012}.{self.name}.{'done' if self.finished else 'open'}"


class Store:
    """Tables under one directory, supporting a single writer and concurrent readers.

    Readers see only committed loads, so the tables are always consistent with each other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = StoragePath(spark, path)
        self._loads = self.location / "_loads"

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Store:
        """Open the store at `path`, raising `FileNotFoundError` if it has no tables."""
        store = cls(spark, path)
        if not store.tables():
            raise FileNotFoundError(f"there is no store at {path}")
        return store

    @classmethod
    def temporary(cls, spark: SparkSession, *specs: TableSpec) -> Store:
        """Create a new store in the shared work directory."""
        return cls(spark, create_work_dir(spark, "store")).create(*specs)

    def create(self, *specs: TableSpec) -> Store:
        """Create the given tables if they do not exist."""
        for spec in specs:
            self.table(spec).create()
        return self

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location.path}/{spec.name}", spec)

    def tables(self) -> list[Table]:
        """List all tables in the store, each with its full schema."""
        paths = (f"{self.location.path}/{name}" for name in self.location.names())
        return [table for path in paths if (table := Table.existing(self.spark, path))]

    def checkpoint_path(self, job: str) -> str:
        """Return a streaming job's checkpoint path, colocated with the tables it writes."""
        return f"{self.location.path}/_checkpoints/{job}"

    def _markers(self) -> list[_LoadMarker]:
        return [_LoadMarker.parse(name) for name in self._loads.names()]

    def version(self) -> int:
        """Return the version of the last committed load, or 0 for a new store."""
        markers = self._markers()
        if not markers:
            return 0
        return markers[-1].version if markers[-1].finished else markers[-1].version - 1

    def _marker_of(self, job: str) -> _LoadMarker | None:
        job_markers = (
            marker
            for marker in self._markers()
            if marker.name.rpartition("-")[0] == job
        )
        return next(job_markers, None)

    def has_open_load(self) -> bool:
        return not all(marker.finished for marker in self._markers())

    def read(self, spec: TableSpec, period: Period = ALL_TIME) -> DataFrame:
        return self.table(spec).read(period, up_to=self.version())

    def last_changes(self, spec: TableSpec) -> DataFrame:
        """Return the rows that the last committed load appended or upserted to a table."""
        return self.table(spec).written_as(self.version())

    def apply(
        self, name: str, write: Callable[[Load], object], follows: str | None = None
    ) -> bool:
        """Run `write` as the load `name` unless it is already committed. Return True if it ran.

        An interrupted load is retried with the same version and sees the same stored rows, so it
        overwrites its own partial output. `follows` names a load that can no longer be replayed,
        such as a stream's previous batch; its marker is reused to keep the commit log small.
        """
        markers = {marker.name: marker for marker in self._markers()}
        if name in markers and markers[name].finished:
            return False
        for other in markers.values():
            if not other.finished and other.name != name:
                raise UnfinishedLoadError(
                    f"load {other.name} of {self.location.path} is open"
                )
        open_marker = _LoadMarker(self.version() + 1, name, finished=False)
        marker_file = self._loads / open_marker.file_name
        if name not in markers and follows in markers:
            (self._loads / markers[follows].file_name).rename(marker_file)
        elif name not in markers:
            marker_file.touch()
        write(Load(self, open_marker.version))
        marker_file.rename(self._loads / open_marker._replace(finished=True).file_name)
        return True

    def run(self, job: str, write: Callable[[Load], object]) -> None:
        """Run `write` as a new load, or retry the uncommitted load of the same `job`."""
        prev_marker = self._marker_of(job)
        self.apply(
            f"{job}-{self.version() + 1}",
            write,
            follows=prev_marker and prev_marker.name,
        )


@dataclass(frozen=True)
class Load:
    """A store transaction that reads the previous version and writes each table once.

    Rows are repartitioned by time before writing, unless `few_dates` is set.
    """

    store: Store
    version: int
    few_dates: bool = False

    def stored(self, spec: TableSpec, period: Period = ALL_TIME) -> DataFrame:
        """Read a table as of the version before this load."""
        return self.store.table(spec).read(period, up_to=self.version - 1)

    def stored_near(
        self, spec: TableSpec, rows: DataFrame, time_col: str | None = None
    ) -> DataFrame:
        """Read stored rows in the same minute buckets as `rows`, or by key for undated tables.

        `time_col` is the timestamp column in `rows` and defaults to `spec.dated_by`.
        """
        table = self.store.table(spec)
        if not table.dates():
            return self.stored(spec)
        if spec.dated_by is None:
            return table.read(up_to=self.version - 1, keys=rows.select(*spec.keys))
        return self.stored(spec, Period.covering(rows, time_col or spec.dated_by))

    def written(self, spec: TableSpec) -> DataFrame:
        """Read back the rows that this load appended or upserted to a table."""
        return self.store.table(spec).written_as(self.version)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append `rows` to a table without keys."""
        self._write(spec, rows, self.version)

    def upsert(
        self, spec: TableSpec, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` (one per key) and delete the keys in `removed` that are not in `rows`."""
        self._write(spec, rows, self.version, removed)

    def add(
        self,
        spec: TableSpec,
        delta_df: DataFrame,
        counter_cols: Sequence[str],
        updates: Mapping[str, Column] | None = None,
    ) -> None:
        """Insert new keys from `delta_df` and increment `counter_cols` for existing keys.

        `delta_df` is read twice, so it should be materialized or cached.
        """
        existing_df = self.stored_near(spec, delta_df)
        self.upsert(
            spec, upsert_add(existing_df, delta_df, spec.keys, counter_cols, updates)
        )

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        table = self.store.table(spec)
        full_partition = Partition.spanning(0, self.version)
        self._write(spec, rows, full_partition.name)
        for date in table.dates():
            table.folder(date, full_partition).make_folder()

    def _write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        version: int | str,
        removed: DataFrame | None = None,
    ) -> None:
        table = self.store.table(spec)
        table.write(rows, version, removed, (lambda df: df) if self.few_dates else None)
        if spec.shown_by:
            table.note_rows_ahead(version)
