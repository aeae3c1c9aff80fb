"""Strict parsing of JSON objects into declared columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    when,
)

from editstream.operators.columns import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# Randomized so that input cannot forge the sentinel and close the JSON wrapper early.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:16]}"


def with_json_object(
    rows: DataFrame, name: str, text: Column, fields: str
) -> DataFrame:
    """Parse `text` into a struct of the DDL `fields`; null unless it is one complete JSON object.

    A value that does not match its field's type becomes null and sets `<name>_has_misfit`.
    `from_json` ignores trailing content, so the text is wrapped in an array followed by a sentinel
    element. The parser only reaches the sentinel if the object ends cleanly.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    schema = f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields}, {_SENTINEL_FIELD} BOOLEAN>>, faulty STRING"
    items = col(name)[_SENTINEL_FIELD]
    corrupt_record = col(name)["faulty"]
    has_sentinel = (size(items) == 2) & get(items, 1)[_SENTINEL_FIELD]
    # Reparse only the few corrupt records, to distinguish type mismatches from syntax errors.
    well_formed = corrupt_record.isNull() | json_object_keys(corrupt_record).isNotNull()
    parsed = with_column_evaluated_once(
        rows, name, from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumns(
        {
            name: when(
                has_sentinel & well_formed, get(items, 0).dropFields(_SENTINEL_FIELD)
            ),
            f"{name}_has_misfit": corrupt_record.isNotNull(),
        }
    )
