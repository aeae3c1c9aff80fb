"""Test data builders and result comparison helpers. All rows built here are synthetic."""

import inspect
import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from editstream.streaming.runner import AVAILABLE_NOW

START = datetime(2024, 1, 1, tzinfo=UTC)
MISSING = object()

_INSTANT = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
SCHEMAS = {
    "edits": {
        "edit_id": _LONG,
        "batch_id": _LONG,
        "ingested_at": _INSTANT,
        "event_time": _INSTANT,
        "title": _TEXT,
        "wiki": _TEXT,
        "language": _TEXT,
        "user_name": _TEXT,
        "is_bot": pa.bool_(),
        "is_new_page": pa.bool_(),
        "delta_bytes": _INT,
        "comment": _TEXT,
        "server_url": _TEXT,
        "namespace": _INT,
    },
    "feed_frames": {"frame_id": _LONG, "received_at": _INSTANT, "frame": _TEXT},
    "topic_messages": {
        "topic_partition": _LONG,
        "topic_offset": _LONG,
        "appended_at": _INSTANT,
        "value": pa.binary(),
    },
    "poll_pages": {
        "poll_id": _LONG,
        "lang": _TEXT,
        "polled_at": _INSTANT,
        "status": _INT,
        "body": _TEXT,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
    },
}


def at(seconds):
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds):
    return at(seconds).isoformat().replace("+00:00", "Z")


def drop_missing_fields(fields):
    return {name: value for name, value in fields.items() if value is not MISSING}


def record(seconds=0, **changed):
    """Build the eleven-field payload of a topic message."""
    fields = {
        "event_time": iso_timestamp(seconds),
        "title": "Alpha",
        "wiki": "enwiki",
        "language": "en",
        "user_name": "ann",
        "is_bot": False,
        "is_new_page": False,
        "delta_bytes": 1,
        "comment": "",
        "server_url": "https://en.example.org",
        "namespace": 0,
    }
    return drop_missing_fields(fields | changed)


def edit(seconds=0, arrived=None, **changed):
    """Build an edit with event time `seconds`, ingested by the batch covering `arrived`."""
    batch_id = math.floor((seconds if arrived is None else arrived) / 10)
    metadata = {
        "batch_id": batch_id,
        "ingested_at": at(batch_id * 10 + 10),
        "event_time": at(seconds),
    }
    return record() | metadata | changed


def message(value, arrived=0, partition=0, **changed):
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    return {
        "topic_partition": partition,
        "appended_at": at(arrived),
        "value": value,
    } | changed


def change(**changed):
    """Build a change feed payload."""
    fields = {
        "type": "edit",
        "namespace": 0,
        "title": "Alpha",
        "wiki": "dewiki",
        "user": "ann",
        "bot": False,
        "comment": "typo",
        "server_url": "https://de.example.org",
        "timestamp": int(at(7).timestamp()),
        "meta": {"dt": iso_timestamp(5)},
        "length": {"old": 100, "new": 112},
    }
    return drop_missing_fields(fields | changed)


def frame(content, arrived=0):
    if isinstance(content, dict):
        content = f"event: message\ndata: {json.dumps(content, ensure_ascii=False)}"
    return {"received_at": at(arrived), "frame": content}


def make_polled_change(seconds=0, **changed):
    """Build a change record in the poll response format."""
    fields = {
        "type": "edit",
        "title": "Alpha",
        "user": "ann",
        "flags": "",
        "oldlen": 10,
        "newlen": 13,
        "comment": "",
        "timestamp": iso_timestamp(seconds),
    }
    return drop_missing_fields(fields | changed)


def page(body, polled=0, lang="en", status=200, **changed):
    if isinstance(body, list):
        body = json.dumps({"query": {"recentchanges": body}})
    return {
        "lang": lang,
        "polled_at": at(polled),
        "status": status,
        "body": body,
    } | changed


def with_serial_numbers(name, rows):
    """Default each row's ID or offset column to its index in `rows`."""
    id_column = (
        "topic_offset" if name == "topic_messages" else next(iter(SCHEMAS[name]))
    )
    return [{id_column: index} | row for index, row in enumerate(rows)]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        with_serial_numbers(name, rows), pa.schema(SCHEMAS[name])
    )


def make_dataset_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_edits_df(spark, rows):
    return make_dataset_df(spark, "edits", rows)


def write_datasets(folder, **rows):
    """Write every dataset to `folder` as Parquet; omitted datasets are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


class LandingFolder:
    """A landing folder that is streamed one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = Path(folder)
        self.name = name
        self.folder.mkdir()

    def land(self, *batches):
        for rows in batches:
            file_index = len(os.listdir(self.folder))
            path = self.folder / f"{file_index}.parquet"
            pq.write_table(make_arrow_table(self.name, rows), path)
            os.utime(path, (file_index + 1, file_index + 1))
        return self

    def stream(self):
        reader = self.spark.readStream.schema(
            make_dataset_df(self.spark, self.name, []).schema
        )
        return reader.option("maxFilesPerTrigger", 1).parquet(str(self.folder))


def run_available_now(start_query, *args, **kwargs):
    """Run a streaming query until all available input has been processed."""
    query = start_query(*args, trigger=AVAILABLE_NOW, **kwargs)
    query.awaitTermination()
    return query


def split_into_chunks(rows, num_chunks):
    chunk_size = math.ceil(len(rows) / num_chunks)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as a list of tuples, preserving row order."""
    return [tuple(row[column] for column in columns) for row in collect_dicts(df)]


def get_reference_sql(query):
    """Return the `<QUERY_NAME>_SQL` constant from the query's module, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_duckdb_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the Parquet files in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table):
    def sort_key(row):
        return [
            (value is None, value)
            for name, value in row.items()
            if name not in float_columns
        ]

    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    return sorted(table.to_pylist(), key=sort_key)


def assert_same_rows(actual_df, expected):
    """Assert that column names, types and rows match, ignoring row order.

    `expected` may be a DataFrame or an Arrow table. Floats are compared approximately.
    """
    actual = actual_df.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        approx_floats = {
            k: pytest.approx(v, rel=1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats
