"""Tests that streaming jobs match batch results across micro-batch splits, restarts and failures."""

import random
import threading
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from editstream.plans import (
    feed as feed_plans,
    polls as poll_plans,
    topic as topic_plans,
)
from editstream.schema.tables import (
    ARTICLE_COUNTS,
    MINUTE_STATS,
    POLL_EDITS,
    QUARANTINE,
    SPIKES,
    TOPIC_EDITS,
)
from editstream.sources.topic import FolderTopic, decode_edits, parse_records
from editstream.store.store import Store
from editstream.store.table import Table
from editstream.streaming import alerts, changes, languages, minutes, responses
from editstream.streaming.producer import start_producer
from tests import awkward
from tests.support import (
    LandingFolder,
    assert_same_rows,
    at,
    run_duckdb_sql,
    split_into_chunks,
    run_available_now,
    make_polled_change,
    message,
    with_serial_numbers,
    page,
    record,
    values,
)

DATA = awkward.generate_datasets()

TOPIC_TABLES = [
    (TOPIC_EDITS, topic_plans.TOPIC_INGEST_SQL),
    (MINUTE_STATS, topic_plans.TOPIC_INGEST_MINUTE_STATS_SQL),
    (
        ARTICLE_COUNTS,
        "SELECT batch_start + INTERVAL 10 SECOND AS counted_at, * EXCLUDE (batch_start)"
        f" FROM ({topic_plans.TOPIC_INGEST_ARTICLE_COUNTS_SQL})",
    ),
    (SPIKES, topic_plans.TOPIC_INGEST_SPIKES_SQL),
    (
        QUARANTINE,
        f"SELECT * EXCLUDE (value_bytes) FROM ({topic_plans.TOPIC_QUARANTINE_SQL})",
    ),
]
POLL_TABLES = [
    (POLL_EDITS, poll_plans.POLL_INGEST_SQL),
    (MINUTE_STATS, poll_plans.POLL_INGEST_MINUTE_STATS_SQL),
    (ARTICLE_COUNTS, poll_plans.POLL_INGEST_ARTICLE_COUNTS_SQL),
    (SPIKES, poll_plans.POLL_INGEST_SPIKES_SQL),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def topic(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "topic", "topic_messages")


@pytest.fixture
def polls(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "polls", "poll_pages")


def make_shuffled_batches(num_batches):
    messages = DATA["topic_messages"]
    return split_into_chunks(
        random.Random(3).sample(messages, len(messages)), num_batches
    )


def assert_tables_match_sql(store, data_dir, tables):
    for spec, statement in tables:
        expected = run_duckdb_sql(data_dir, statement)
        assert_same_rows(store.read(spec).select(expected.schema.names), expected)


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_processing_time_trigger_compacts_closed_partitions(topic, store):
    def land_and_stream(offset):
        return topic.land([message(record(), topic_offset=offset)]).stream()

    run_available_now(
        languages.start_rolling_languages, decode_edits(land_and_stream(0)), store
    )
    query = languages.start_rolling_languages(
        decode_edits(land_and_stream(1)), store, trigger="1 second"
    )
    query.processAllAvailable()
    query.stop()
    for thread in threading.enumerate():
        if thread.name == "compaction":
            thread.join()
    table = store.table(languages.LANGUAGE_WINDOWS)
    assert [table.file_count(date) for date in table.dates()] == [1, 1]
    assert values(store.read(table.spec), "edit_count") == [(2,)] * 6


def test_producer_resumes_without_loss_or_duplicates(spark, tmp_path, awkward_dir):
    frames = LandingFolder(spark, tmp_path / "frames", "feed_frames")
    target = FolderTopic(str(tmp_path / "published"))
    for batch in split_into_chunks(
        with_serial_numbers("feed_frames", DATA["feed_frames"]), 2
    ):
        query = run_available_now(
            start_producer, frames.land(batch).stream(), target, f"{tmp_path}/position"
        )
    assert query.lastProgress.observedMetrics["producer"].published > 0
    expected = run_duckdb_sql(awkward_dir, feed_plans.FEED_TO_TOPIC_SQL)
    assert_same_rows(parse_records(target.read(spark)), expected)


def test_minute_stats_without_watermark_include_all_edits(topic, store, awkward_dir):
    edits_df = decode_edits(topic.land(*make_shuffled_batches(2)).stream())
    run_available_now(minutes.start_minute_stats, edits_df, store, late_limit=None)
    minute_stats_sql = topic_plans.TOPIC_INGEST_MINUTE_STATS_SQL
    statement = f"SELECT * EXCLUDE (top_language) FROM ({minute_stats_sql})"
    assert_tables_match_sql(store, awkward_dir, [(MINUTE_STATS, statement)])
    single_batch_df = topic_plans.stream_stats_with_watermark(
        store.spark, awkward_dir, read_span=timedelta(days=36_500)
    )
    assert_same_rows(single_batch_df, run_duckdb_sql(awkward_dir, statement))


def test_watermark_keeps_on_time_edits_and_evicts_closed_windows(topic, store):
    at_watermark = record(600, user_name="bob")
    too_late = record(0, user_name="bob")
    for batch in (
        [record(0), record(600), record(1200)],
        [at_watermark, record(601), too_late],
    ):
        edits_df = decode_edits(
            topic.land([message(value) for value in batch]).stream()
        )
        query = run_available_now(minutes.start_minute_stats, edits_df, store)
    stats = values(
        store.read(MINUTE_STATS), "window_start", "total_edits", "unique_editors"
    )
    assert sorted(stats) == [(at(0), 1, 1), (at(600), 3, 2), (at(1200), 1, 1)]
    window_state_rows = 2
    editor_state_rows = 3
    shard_state_rows = 3
    assert (
        count_state_rows(query)
        == window_state_rows + editor_state_rows + shard_state_rows
    )


def test_state_recovers_after_crash_between_store_commit_and_checkpoint(
    topic, store, monkeypatch
):
    def apply_then_crash(*args, apply=Store.apply, **kwargs):
        apply(*args, **kwargs)
        raise OSError("made-up failure")

    edits_df = decode_edits(
        topic.land([message(record(0))], [message(record(1))]).stream()
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "apply", apply_then_crash)
        run_available_now(minutes.start_minute_stats, edits_df, store)
    run_available_now(minutes.start_minute_stats, edits_df, store)
    assert values(store.read(MINUTE_STATS), "total_edits", "unique_editors") == [(2, 1)]


def test_deduplicates_changes_across_batches_with_bounded_state(
    spark, polls, tmp_path, awkward_dir
):
    paths = str(tmp_path / "emitted"), str(tmp_path / "position")
    *earlier_batches, last_batch = split_into_chunks(DATA["poll_pages"], 4)
    run_available_now(
        changes.start_distinct_changes, polls.land(*earlier_batches).stream(), *paths
    )
    run_available_now(
        changes.start_distinct_changes, polls.land(last_batch).stream(), *paths
    )
    expected = run_duckdb_sql(awkward_dir, poll_plans.STREAM_DEDUP_CHANGES_SQL)
    assert_same_rows(spark.read.parquet(paths[0]), expected)
    now, hour = 200_000, 3600
    polls.land(
        [page([make_polled_change(now + hour)], now)],
        [page([make_polled_change(now - hour)], now)],
    )
    assert (
        count_state_rows(
            run_available_now(changes.start_distinct_changes, polls.stream(), *paths)
        )
        == 2
    )
    assert spark.read.parquet(paths[0]).count() == expected.num_rows + 2


def test_rolling_languages_handle_out_of_order_input_and_restarts(
    topic, store, awkward_dir
):
    for batch in make_shuffled_batches(3):
        run_available_now(
            languages.start_rolling_languages,
            decode_edits(topic.land(batch).stream()),
            store,
        )
    top_languages_df = languages.top_languages_per_window(
        store.read(languages.LANGUAGE_WINDOWS)
    )
    assert_same_rows(
        top_languages_df,
        run_duckdb_sql(awkward_dir, topic_plans.STREAM_ROLLING_LANGUAGES_SQL),
    )


def test_page_responses_join_regardless_of_arrival_order(topic, store, awkward_dir):
    for batch in make_shuffled_batches(3):
        run_available_now(
            responses.start_new_page_responses,
            decode_edits(topic.land(batch).stream()),
            store,
        )
    statement = topic_plans.STREAM_NEW_PAGE_RESPONSES_SQL
    assert_tables_match_sql(store, awkward_dir, [(responses.PAGE_RESPONSES, statement)])


@pytest.mark.parametrize(
    "reads",
    [split_into_chunks(DATA["topic_messages"], 3), make_shuffled_batches(3)],
    ids=["in order", "shuffled"],
)
def test_alerts_are_independent_of_batching_and_order(topic, store, awkward_dir, reads):
    run_available_now(alerts.start_alert_lifecycle, topic.land(*reads).stream(), store)
    assert_tables_match_sql(
        store,
        awkward_dir,
        [(alerts.RUN_ALERTS, topic_plans.STREAM_ALERT_LIFECYCLE_SQL)],
    )


def test_alerts_open_merge_and_expire(topic, store):
    def process_and_get_alerts(*messages):
        run_available_now(
            alerts.start_alert_lifecycle, topic.land(list(messages)).stream(), store
        )
        columns = ("started_at", "detected_at", "edits", "is_active")
        return sorted(values(store.read(alerts.RUN_ALERTS), *columns))

    two_bursts = (message(record(time), arrived=130) for time in [0] * 4 + [120] * 5)
    assert process_and_get_alerts(*two_bursts) == [(at(120), at(120), 5, True)]
    assert process_and_get_alerts(message(record(60), arrived=120 + 900)) == [
        (at(0), at(60), 10, True)
    ]
    assert process_and_get_alerts(message(None, arrived=120 + 901)) == [
        (at(0), at(60), 10, False)
    ]
