"""Tests for JDBC reads and writes, using an embedded in-process database."""

import pytest
from editstream.schema.tables import ARTICLE_COUNTS, DASHBOARD_TABLES, EDITS, SPIKES
from editstream.sources.database import SETTING_PREFIX, Database
from editstream.sources.datasets import read_edits
from editstream.store.relational import DatabaseTables
from editstream.store.snapshot import Snapshot
from tests.support import assert_same_rows, edit, make_edits_df, values


@pytest.fixture
def tables(spark):
    return DatabaseTables.temporary(spark)


def test_snapshot_write_is_idempotent(spark, awkward_dir, tables):
    snapshot = Snapshot.of_history(read_edits(spark, awkward_dir))
    for _ in range(2):
        tables.create().write(snapshot)
    for spec, actual_df, expected_df in zip(
        DASHBOARD_TABLES, tables.snapshot(), snapshot
    ):
        assert_same_rows(actual_df, spec.shape(expected_df))


def test_rollups_are_overwritten_unless_insert_only(spark, tables):
    for edit_count in (11, 12):
        edits_df = make_edits_df(spark, [edit(title="Alpha ")] + [edit()] * edit_count)
        tables.create().write(Snapshot.of_history(edits_df), insert_only=[SPIKES])
    counts = dict(values(tables.read(ARTICLE_COUNTS), "title", "edit_count"))
    assert counts == {"Alpha": 12, "Alpha ": 1}
    assert values(tables.read(SPIKES), "edits_in_window") == [(11,)]
    assert tables.count(EDITS) == 13


def test_merge_is_idempotent_when_committed_task_is_retried(spark, monkeypatch, tables):
    edits_df = make_edits_df(spark, [edit()] * 9)
    database = tables.database
    original_append = Database.append
    already_committed = [edits_df.filter("edit_id = 4")]

    def append_with_task_retry(self, df, table):
        if already_committed:
            original_append(self, already_committed.pop(), table)
        original_append(self, df, table)

    monkeypatch.setattr(Database, "append", append_with_task_retry)
    for _ in range(2):
        database.create(edits_df, "copy", key="edit_id")
        database.merge(edits_df, "copy", key="edit_id")
        assert_same_rows(database.read(spark, "copy"), edits_df)


def test_database_settings(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError):
        Database.from_settings(session)
    # Dummy JDBC URL and credentials.
    for name, value in {
        "url": "jdbc:example:db",
        "user": "ann",
        "password": "made-up",
    }.items():
        session.conf.set(SETTING_PREFIX + name, value)
    database = Database.from_settings_or_embedded(session)
    assert database == Database("jdbc:example:db", "ann", "made-up")
    assert "made-up" not in repr(database)
