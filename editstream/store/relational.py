"""Read and write the four dashboard tables in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unix_micros

from editstream.schema.spec import TableSpec
from editstream.schema.tables import DASHBOARD_TABLES, EDITS
from editstream.session import run_concurrently
from editstream.sources.database import Database
from editstream.store.snapshot import Snapshot
from editstream.store.store import Load

# Surrogate key hashed from a row's key columns. Databases differ in case sensitivity, handling of
# trailing spaces and index length limits; a hash compares the same way in all of them.
ROW_KEY = "row_key"


@dataclass(frozen=True)
class DatabaseTables:
    """Dashboard tables whose names start with `prefix`. All writes are idempotent."""

    spark: SparkSession
    database: Database
    prefix: str = ""

    @classmethod
    def temporary(cls, spark: SparkSession) -> DatabaseTables:
        """Use a unique table prefix in the configured database, falling back to an embedded one."""
        return cls(
            spark,
            Database.from_settings_or_embedded(spark),
            f"t{uuid.uuid4().hex[:12]}_",
        )

    def create(self) -> DatabaseTables:
        """Create missing tables, each with its key and an index on the time column for queries."""
        for spec in DASHBOARD_TABLES:
            empty_df = _with_row_key(spec, self.spark.createDataFrame([], spec.schema))
            time_col = spec.shown_by or spec.dated_by
            self.database.create(
                empty_df, self._name(spec), _key_column(spec), indexed=[time_col]
            )
        return self

    def write(
        self, snapshot: Snapshot, insert_only: Collection[TableSpec] = ()
    ) -> None:
        """Upsert a snapshot, inserting new keys and overwriting existing rollup rows.

        Existing rows in the edit table and in `insert_only` tables are never overwritten.
        """

        def merge_table(spec: TableSpec, rows: DataFrame) -> None:
            rows = _with_row_key(spec, spec.shape(rows))
            overwrite = spec not in (EDITS, *insert_only)
            self.database.merge(rows, self._name(spec), _key_column(spec), overwrite)

        run_concurrently(
            self.spark,
            *(partial(merge_table, *pair) for pair in zip(DASHBOARD_TABLES, snapshot)),
        )

    def mirror(self, load: Load, insert_only: Collection[TableSpec] = ()) -> None:
        """Replicate a load's output to the database. As its last step, this reruns on a retry."""
        self.write(Snapshot(*map(load.written, DASHBOARD_TABLES)), insert_only)

    def read(self, spec: TableSpec) -> DataFrame:
        partition_col = next(
            (c for c in ("edit_id", "batch_id") if c in spec.schema.names), None
        )
        return self.database.read(self.spark, self._name(spec), partition_col).drop(
            ROW_KEY
        )

    def count(self, spec: TableSpec) -> int:
        return self.database.count(self.spark, self._name(spec))

    def snapshot(self) -> Snapshot:
        return Snapshot(*map(self.read, DASHBOARD_TABLES))

    def _name(self, spec: TableSpec) -> str:
        return self.prefix + spec.name


def _key_column(spec: TableSpec) -> str:
    return ROW_KEY if spec.keys else "edit_id"


def _with_row_key(spec: TableSpec, rows: DataFrame) -> DataFrame:
    def normalize_key(name: str) -> Column:
        return unix_micros(name).alias(name) if name == spec.dated_by else col(name)

    if not spec.keys:
        return rows
    return rows.withColumn(
        ROW_KEY, sha2(to_json(struct(*map(normalize_key, spec.keys))), 224)
    )
