from datetime import date, timedelta
from functools import partial
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit, transform

from editstream.functions.times import parse_time
from editstream.schema.spec import TableSpec
from editstream.schema.tables import EDITS, POLL_EDITS, TOPIC_EDITS, make_edit_id
from editstream.store.compaction import StreamCompactor, compact
from editstream.store.period import Period
from editstream.store.store import Load, Store, UnfinishedLoadError
from editstream.store.table import Table, VersionExpiredError
from tests.support import at, edit, make_edits_df, values

DAY = 86_400
COLUMNS = "time TIMESTAMP, name STRING, amount INT"
APPEND_TABLE = TableSpec("log", COLUMNS, dated_by="time")
UPSERT_TABLE = TableSpec("latest", COLUMNS, dated_by="time", keys=("time", "name"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path).create(APPEND_TABLE, UPSERT_TABLE)


def make_rows_df(store, *rows):
    values_sql = ", ".join(
        f"(TIMESTAMP '{at(time)}', '{name}', {amount})" for time, name, amount in rows
    )
    return store.spark.sql(f"VALUES {values_sql} AS t(time, name, amount)")


def write_both_tables(store, load_name, *rows, then=lambda: None):
    def write(load):
        load.append(APPEND_TABLE, make_rows_df(store, *rows))
        then()
        load.upsert(UPSERT_TABLE, make_rows_df(store, *rows))

    return store.apply(load_name, write)


def read_amounts(store, spec, *period):
    return sorted(values(store.read(spec, *period), "name", "amount"))


def crash():
    raise OSError("made-up failure")


def test_new_tables_are_empty_with_declared_schema(store):
    assert store.read(UPSERT_TABLE).schema == UPSERT_TABLE.schema
    assert read_amounts(store, APPEND_TABLE) == read_amounts(store, UPSERT_TABLE) == []


def test_store_rejects_mixing_topic_and_poll_tables(store):
    store.create(TOPIC_EDITS).create(TOPIC_EDITS, EDITS)
    with pytest.raises(ValueError):
        store.create(POLL_EDITS)


def test_committed_load_is_not_reapplied(store):
    assert write_both_tables(store, "first", (0, "a", 1), (0, "b", 1))
    assert write_both_tables(store, "second", (0, "a", 2))
    assert not write_both_tables(store, "first", (0, "a", 1), (0, "b", 1))
    assert read_amounts(store, APPEND_TABLE) == [("a", 1), ("a", 2), ("b", 1)]
    assert read_amounts(store, UPSERT_TABLE) == [("a", 2), ("b", 1)]


def test_failed_load_is_invisible_and_blocks_other_loads_until_retried(store):
    write_both_tables(store, "first", (0, "a", 1))
    with pytest.raises(OSError):
        write_both_tables(store, "second", (0, "a", 2), then=crash)
    assert (
        read_amounts(store, APPEND_TABLE)
        == read_amounts(store, UPSERT_TABLE)
        == [("a", 1)]
    )
    with pytest.raises(UnfinishedLoadError):
        write_both_tables(store, "third", (0, "a", 3))
    write_both_tables(store, "second", (0, "a", 2))
    assert read_amounts(store, APPEND_TABLE) == [("a", 1), ("a", 2)]


def test_replace_deletes_keys_missing_from_source(store):
    write_both_tables(
        store, "first", (0, "kept", 1), (0, "gone", 1), (DAY, "gone too", 1)
    )
    store.run(
        "replace",
        lambda load: load.replace(UPSERT_TABLE, make_rows_df(store, (0, "kept", 2))),
    )
    assert read_amounts(store, UPSERT_TABLE) == [("kept", 2)]


def test_period_prunes_date_partitions(store):
    write_both_tables(
        store, "first", *((day * DAY - 1, f"day {day}", day) for day in range(5))
    )
    period = Period.covering(
        make_rows_df(store, (0, "", 0), (3 * DAY, "", 0)), "time", timedelta(hours=1)
    )
    assert read_amounts(store, APPEND_TABLE, period) == [("day 0", 0), ("day 3", 3)]
    assert len(store.read(APPEND_TABLE, Period.since(at(3 * DAY))).inputFiles()) == 1


@pytest.mark.parametrize("few_dates", [True, False])
def test_each_file_is_sorted_by_time(store, few_dates):
    times_df = store.spark.range(400).selectExpr(
        "timestamp_seconds(hash(id) % 9999) time", "'a' name"
    )
    Load(store, 1, few_dates).upsert(
        UPSERT_TABLE, times_df.distinct(), removed=times_df
    )
    for file in store.table(UPSERT_TABLE).read().inputFiles():
        stored_times = pq.ParquetFile(urlsplit(file).path).read()["time"].to_pylist()
        assert stored_times == sorted(stored_times)


def test_extreme_dates_can_be_written_and_read(store):
    time_strings = lit(
        ["0000-01-01T00:00Z", "1500-03-01T00:00", "9999-12-31T23:00-05:00"]
    )
    df = store.spark.range(1).select(
        explode(transform(time_strings, parse_time)).alias("time")
    )
    store.run("ends", lambda load: load.append(APPEND_TABLE, df))
    assert store.read(APPEND_TABLE, Period.covering(df, "time")).count() == 3


def test_spec_fills_defaults_and_reports_first_null_required_column(spark):
    df = make_edits_df(spark, [edit(), edit(wiki=None)]).drop(
        "is_bot", "namespace", "comment"
    )
    conformed_df = EDITS.shape(df.drop("ingested_at")).withColumn(
        "missing", EDITS.first_null()
    )
    assert values(conformed_df, "is_bot", "namespace", "comment", "missing") == [
        (False, 0, None, None),
        (False, 0, None, "wiki"),
    ]


@pytest.mark.parametrize("serial, lane", [(0, 4096), (0, -1), (2**51, 0)])
def test_edit_id_rejects_out_of_range_position(spark, serial, lane):
    def compute_edit_id(*position):
        df = spark.sql("SELECT ? AS serial, ? AS lane", list(position))
        return df.select(make_edit_id("serial", "lane")).first()[0]

    assert compute_edit_id(2**51 - 1, 4095) == 2**63 - 1
    with pytest.raises(SparkRuntimeException, match="no edit id"):
        compute_edit_id(serial, lane)


def write_fragmented_tables(store):
    for load_number in range(3):
        write_both_tables(
            store,
            f"load {load_number}",
            *((day * DAY, f"day {day}", load_number) for day in range(3)),
        )
    return read_amounts(store, APPEND_TABLE), read_amounts(store, UPSERT_TABLE)


def file_counts(store):
    return [
        [table.file_count(day) for day in table.dates()] for table in store.tables()
    ]


def test_compaction_merges_only_closed_partitions_and_later_upserts_apply(store):
    rows_before = write_fragmented_tables(store)
    compact(store, before=date(2024, 1, 3))
    assert (
        read_amounts(store, APPEND_TABLE),
        read_amounts(store, UPSERT_TABLE),
    ) == rows_before
    assert file_counts(store) == [[1, 1, 3], [1, 1, 3]]
    assert not write_both_tables(store, "load 2", (0, "day 0", 2))
    write_both_tables(store, "late", (0, "day 0", 9))
    assert read_amounts(store, UPSERT_TABLE)[0] == ("day 0", 9)


def test_interrupted_compaction_preserves_rows_and_does_not_block_loads(
    store, monkeypatch
):
    def write_one_partition_then_crash(table, rows, *args, write=Table.write, **kwargs):
        write(table, rows.filter(col("time") < at(DAY)), *args, **kwargs)
        crash()

    rows_before = write_fragmented_tables(store)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "write", write_one_partition_then_crash)
        compact(store, before=date(2024, 1, 3))
    assert file_counts(store) == [[1, 3, 3], [3, 3, 3]]
    assert (
        read_amounts(store, APPEND_TABLE),
        read_amounts(store, UPSERT_TABLE),
    ) == rows_before
    assert not store.has_open_load()
    compact(store, before=date(2024, 1, 3))
    assert (
        read_amounts(store, APPEND_TABLE),
        read_amounts(store, UPSERT_TABLE),
    ) == rows_before
    assert file_counts(store) == [[1, 1, 3], [1, 1, 3]]


@pytest.mark.parametrize(
    "spec", [APPEND_TABLE, UPSERT_TABLE], ids=["appends", "upserts"]
)
def test_snapshot_reads_are_isolated_from_loads_and_compaction(store, spec):
    write_fragmented_tables(store)
    version = store.version()
    planned_df = store.read(spec)
    rows = read_amounts(store, spec)
    write_both_tables(store, "later", (0, "day 0", 9))
    compact(store, before=date(2024, 1, 9))
    for snapshot_df in (planned_df, store.table(spec).read(up_to=version)):
        assert sorted(values(snapshot_df, "name", "amount")) == rows

    current_rows = read_amounts(store, spec)
    compact(store, before=date(2024, 1, 9), retention=timedelta(0))
    assert read_amounts(store, spec) == current_rows
    assert len(store.table(spec).all_parts("2024-01-01")) == 1
    with pytest.raises(VersionExpiredError):
        store.table(spec).read(up_to=version)


def test_compaction_can_run_during_load(store):
    appended_rows, _ = write_fragmented_tables(store)
    write_both_tables(
        store, "busy", (0, "new", 9), then=partial(compact, store, date(2024, 1, 9))
    )
    assert read_amounts(store, APPEND_TABLE) == [*appended_rows, ("new", 9)]
    assert file_counts(store) == [[2, 1, 1], [2, 1, 1]]


def test_tiered_stream_compaction_preserves_deletes(store, monkeypatch):
    monkeypatch.setattr("editstream.store.compaction.TIERS", (3, 9))
    compactor = StreamCompactor(store)
    for batch_id in range(13):
        upserts_df, deletes_df = (
            make_rows_df(store, (0, f"key {n}", n)) for n in (batch_id, batch_id - 1)
        )
        store.run(
            "batch",
            partial(
                Load.upsert, spec=UPSERT_TABLE, rows=upserts_df, removed=deletes_df
            ),
        )
        compactor.run(now=at(0))
        assert read_amounts(store, UPSERT_TABLE) == [(f"key {batch_id}", batch_id)]
    assert [part.name for part in store.table(UPSERT_TABLE).parts("2024-01-01")] == [
        "13",
        "12_10",
        "9_1",
    ]
