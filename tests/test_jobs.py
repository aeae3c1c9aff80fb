"""Tests that batch jobs are idempotent."""

from datetime import date

import pytest

from editstream.jobs import daily, rebuild, scheduled, upkeep
from editstream.schema.tables import DASHBOARD_TABLES, EDITS, MINUTE_STATS, SPIKES
from editstream.sources.datasets import read_edits
from editstream.store.snapshot import Snapshot
from editstream.store.store import Load, Store
from tests.support import (
    make_dataset_df,
    assert_same_rows,
    at,
    edit,
    make_edits_df,
    make_polled_change,
    page,
    values,
)

DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def assert_tables_match_history(store, history_df):
    actual = Snapshot.of_store(store)
    expected = Snapshot.of_history(history_df)
    for spec, actual_df, expected_df in zip(DASHBOARD_TABLES, actual, expected):
        assert_same_rows(actual_df, spec.shape(expected_df))


def test_daily_merge_is_idempotent_on_retry_and_redelivery(spark, store):
    merge = daily.ADD_MINUTE_COUNTERS
    batch1, batch2 = daily.build_daily_batches(
        make_edits_df(spark, [edit(0), edit(1, arrived=DAY)]), merge
    )

    def write_and_fail(load, delta_df):
        merge.write(load, delta_df)
        raise OSError("made-up failure after the write")

    daily.merge_daily_batch(store, batch1, merge)
    with pytest.raises(OSError):
        daily.merge_daily_batch(store, batch2, merge._replace(write=write_and_fail))
    applied = [
        daily.merge_daily_batch(store, batch, merge)
        for batch in (batch2, batch2, batch1)
    ]
    assert applied == [True, False, False]
    assert values(store.read(daily.MINUTE_COUNTERS), "total_edits", "loads") == [(2, 2)]


def test_late_arriving_edit_does_not_overwrite_latest_edit(spark, store):
    rows = [edit(5, user_name=None), edit(4, arrived=DAY, user_name="late")]
    for batch in daily.build_daily_batches(
        make_edits_df(spark, rows), daily.UPDATE_ARTICLE_TOTALS
    ):
        daily.merge_daily_batch(store, batch, daily.UPDATE_ARTICLE_TOTALS)
    totals_df = store.read(daily.ARTICLE_TOTALS)
    assert values(totals_df, "total_edits", "first_edit", "last_user") == [
        (2, at(4), None)
    ]


def test_rebuild_picks_up_appended_history(spark, store):
    initial, extended = (
        [edit(0)] * edit_count + [edit(DAY)] for edit_count in (10, 11)
    )
    extended = make_edits_df(spark, initial + extended)
    assert rebuild.rebuild_store(store, make_edits_df(spark, initial))
    assert rebuild.rebuild_store(store, extended)
    assert not rebuild.rebuild_store(store, extended)
    assert_tables_match_history(store, extended)


def test_rebuild_picks_up_updates_and_deletes(spark, store):
    def make_history_df(*extra_edits, **overrides):
        return make_edits_df(spark, [edit(0, **overrides), *extra_edits])

    rebuild.rebuild_store(
        store, make_history_df(edit(DAY), comment="x", server_url=None)
    )
    assert rebuild.rebuild_store(
        store, make_history_df(edit(DAY), comment=None, server_url="x")
    )
    assert rebuild.rebuild_store(
        store, corrected_df := make_history_df(title="Corrected")
    )
    assert_tables_match_history(store, corrected_df)


def test_rebuild_rejects_null_in_required_column(spark, store):
    with pytest.raises(ValueError):
        rebuild.rebuild_store(store, make_edits_df(spark, [edit(language=None)]))


def test_repair_rewrites_only_minutes_with_late_edits(spark, store):
    edits_df = make_edits_df(
        spark, [edit(0), edit(1, arrived=500), edit(60), edit(120, arrived=500)]
    )
    rebuild.rebuild_minute_stats(store, edits_df.filter(~upkeep.is_late()))
    report_df = upkeep.repair_minutes(
        store, edits_df, edits_df.filter(upkeep.is_late())
    )
    assert sorted(values(report_df, *report_df.columns)) == [
        (at(0), "updated", 1, 2, 1, 1),
        (at(120), "inserted", 0, 1, 0, 1),
    ]
    assert_same_rows(
        store.read(MINUTE_STATS), Snapshot.of_history(edits_df).minute_stats
    )


def test_alert_expiry_retains_all_rows_and_is_idempotent(spark, store):
    rebuild.rebuild_store(store, make_edits_df(spark, [edit(0), edit(10)] * 11))
    for _ in range(2):
        upkeep.expire_alerts(store, as_of=at(20 + 900))
        alerts = sorted(values(store.read(SPIKES), "detected_at", "is_active"))
        assert alerts == [(at(10), False), (at(20), True)]
    assert store.last_changes(SPIKES).isEmpty()


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduped_df = upkeep.distinct_edits(read_edits(spark, awkward_dir))
    assert (
        values(upkeep.distinct_edits(deduped_df), "copies")
        == [(1,)] * deduped_df.count()
    )


def test_backfill_updates_all_dashboard_tables_idempotently(spark, store):
    existing_rows = [
        edit(1.75, user_name="someone else"),
        edit(70, edit_id=-2),
        edit(DAY),
    ]
    rebuild.rebuild_store(store, make_edits_df(spark, existing_rows))
    changes = [make_polled_change(second) for second in range(1, 13)] + [
        make_polled_change(20, title=None)
    ]
    for _ in range(2):
        upkeep.backfill_from_polls(
            store, make_dataset_df(spark, "poll_pages", [page(changes, 99)])
        )
        ids = values(store.read(EDITS), "edit_id")
        assert len(ids) == len(set(ids)) == 3 + 11
    assert values(store.read(SPIKES), "detected_at", "edits_in_window") == [
        (at(99), 11)
    ]
    assert_tables_match_history(store, store.read(EDITS))


def test_scheduled_load_logs_each_day_once_after_failure(spark, store, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure before the log is written")

    edits_df = make_edits_df(
        spark, [edit(0)] * 5 + [edit(1, arrived=DAY), edit(DAY, title="Beta")]
    )
    day1, day2, empty_day = (date(2024, 1, day) for day in (1, 2, 3))
    scheduled.load_day(store, edits_df, day1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "written", fail)
        scheduled.load_day(store, edits_df, day2)
    applied = [
        scheduled.load_day(store, edits_df, day)
        for day in (day2, day2, day1, empty_day)
    ]
    assert applied == [True, False, False, False]
    log_df = store.read(scheduled.LOAD_LOG)
    assert sorted(values(log_df, *log_df.columns))[5:] == [
        (day2, "article_totals", 1, 1, 2, 7),
        (day2, "edit_stats_1min", 1, 1, 2, 7),
        (day2, "edits", 2, 0, 7, 7),
        (day2, "spikes", 0, 0, 1, None),
        (day2, "top_articles", 1, 1, 2, 7),
    ]
