"""Table definitions and schema enforcement."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """Schema, partitioning and keys of a stored table.

    `columns` is a DDL string in which NOT NULL marks the required columns. Rows are partitioned by
    `date_column`, the UTC date of the `dated_by` timestamp. Tables with `keys` are upserted; the
    rest are append-only. `defaults` provides a literal or a Column factory for columns that a
    writer omits. `shown_by` is a secondary timestamp that readers use for lookback filters; it can
    fall on a later date than `dated_by`, but rarely does.
    """

    name: str
    columns: str
    dated_by: str | None
    date_column: str = "date"
    keys: tuple[str, ...] = ()
    defaults: Mapping[str, object | Callable[[], Column]] = field(default_factory=dict)
    shown_by: str | None = None

    def __post_init__(self):
        if self.keys and self.dated_by not in (None, *self.keys):
            raise ValueError(f"{self.name}: the keys must include {self.dated_by}")

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def to_json(self) -> str:
        """Serialize the spec as table metadata, omitting defaults since only writers need them."""
        names = ("name", "columns", "dated_by", "date_column", "keys", "shown_by")
        return json.dumps({name: getattr(self, name) for name in names})

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        definition = json.loads(text)
        return cls(**definition | {"keys": tuple(definition["keys"])})

    def with_columns(self, columns: str) -> TableSpec:
        return replace(self, columns=f"{self.columns}, {columns}")

    def shape(self, rows: DataFrame) -> DataFrame:
        """Select and cast `rows` to the table schema, filling missing columns with defaults."""
        input_columns = set(rows.columns)
        missing_defaults = {
            name: self._default(name)
            for name in self.schema.names
            if name not in input_columns
        }
        casts = (
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        )
        return rows.withColumns(missing_defaults).selectExpr(*casts)

    def _default(self, name: str) -> Column:
        default = self.defaults.get(name)
        return default() if callable(default) else lit(default)

    def first_null(self, subset: Collection[str] | None = None) -> Column:
        """Return the name of the first column violating NOT NULL, or null if there is none."""
        required = [
            column.name
            for column in self.schema
            if not column.nullable and (subset is None or column.name in subset)
        ]
        return coalesce(*(when(col(name).isNull(), name) for name in required))
