import json

import pytest

from editstream.cli import main
from editstream.jobs.scheduled import LOAD_LOG
from editstream.sources.database import Database
from editstream.sources.feed import write_capture
from editstream.store.store import Store
from editstream.streaming.alerts import RUN_ALERTS
from tests.support import (
    LandingFolder,
    make_dataset_df,
    change,
    frame,
    iso_timestamp,
    make_polled_change,
    message,
    page,
    record,
    values,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_capture_files_to_dashboard_end_to_end(spark, run, tmp_path):
    frames_dir = tmp_path / "frames"
    store_args = ("--store", tmp_path / "store")
    catch_up_args = (
        "catch-up",
        "--capture",
        "--frames",
        frames_dir,
        "--topic",
        tmp_path / "topic",
        *store_args,
    )
    as_of_args = ("--as-of", iso_timestamp(60))
    for total in (11, 22):
        burst_df = make_dataset_df(spark, "feed_frames", [frame(change())] * 11)
        write_capture(burst_df.coalesce(1), str(frames_dir))
        assert run(*catch_up_args, *as_of_args) == [
            {
                "place": 1,
                "title": "Alpha",
                "wiki": "dewiki",
                "total_edits": total,
                "is_spike": True,
            }
        ]
    (minute_row,) = run("read", "velocity", *store_args, *as_of_args, "--minutes", 1)
    assert (minute_row["window_start"], minute_row["total_edits"]) == (
        "2024-01-01T00:00:00+00:00",
        22,
    )
    assert len(run("read", "spikes", *store_args, "--limit", 1)) == 1
    run("expire-alerts", *store_args, "--as-of", "2999-01-01")
    run("compact", *store_args)
    assert run("read", "spikes", *store_args) == []
    with pytest.raises(ValueError):
        run("replay", *store_args, "--topic", tmp_path / "topic")
    statement = "SELECT count(DISTINCT edit_id) AS edits FROM edits WHERE wiki = :wiki"
    assert run("sql", statement, "wiki=dewiki", *store_args) == [{"edits": 22}]


def test_per_wiki_landing_folders_are_merged_and_replayable(spark, run, tmp_path):
    for lang in ("de", "fr"):
        LandingFolder(spark, tmp_path / lang, "poll_pages").land(
            [page([make_polled_change()], lang=None)]
        )
    source_args, target_args = (
        ("--store", tmp_path / name) for name in ("first", "second")
    )
    topic_args = ("--topic", tmp_path / "topic")
    trigger_args = ("--trigger", "available-now")
    run(
        "ingest-polls",
        "--landing",
        tmp_path,
        "--languages",
        "de",
        "fr",
        *source_args,
        *trigger_args,
    )
    run("replay", *source_args, *topic_args)
    run("ingest-topic", *topic_args, *target_args, *trigger_args)
    languages = run("query", "top_languages", "--data", target_args[1])
    assert [(row["language"], row["edit_count"]) for row in languages] == [
        ("de", 1),
        ("fr", 1),
    ]


def test_additional_consumer_writes_to_its_own_store(spark, run, tmp_path):
    LandingFolder(spark, tmp_path / "topic", "topic_messages").land(
        [message(record())] * 5
    )
    store_args = ("--store", tmp_path / "store")
    run(
        "consume",
        "alerts",
        "--topic",
        tmp_path / "topic",
        *store_args,
        "--trigger",
        "available-now",
    )
    assert values(
        Store(spark, store_args[1]).read(RUN_ALERTS), "edits", "is_active"
    ) == [(5, True)]


def test_health_check_raises_for_invalid_store_path(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("read", "health", "--store", tmp_path)


def test_query_writes_parquet_output(spark, run, awkward_dir, tmp_path):
    assert (
        run("query", "live_feed", "--data", awkward_dir, "--output", tmp_path / "feed")
        == []
    )
    assert spark.read.parquet(str(tmp_path / "feed")).count() == 50


def test_query_exits_when_result_exceeds_print_limit(run, awkward_dir, monkeypatch):
    monkeypatch.setattr("editstream.cli.MAX_PRINTED_ROWS", 49)
    with pytest.raises(SystemExit, match="--output"):
        run("query", "live_feed", "--data", awkward_dir)


def test_separate_feeds_to_database_end_to_end(spark, run, tmp_path):
    poll_times = {"de": (30, 30, 7200), "fr": (10,)}
    for lang, times in poll_times.items():
        pages = [
            page([make_polled_change(time)], time, lang=None, poll_id=9999 - time)
            for time in times
        ]
        LandingFolder(spark, tmp_path / lang, "poll_pages").land(pages)
    log_dir = tmp_path / "log"
    trigger_args = ("--trigger", "available-now")
    run(
        "merge-feeds",
        *(f"{lang}={tmp_path / lang}" for lang in poll_times),
        "--target",
        log_dir,
    )
    merged_rows = values(spark.read.parquet(str(log_dir)), "turn", "wiki", "copies")
    assert sorted(merged_rows) == [(1, "frwiki", 1), (2, "dewiki", 2), (3, "dewiki", 1)]

    db_args = ("--database", Database.from_settings_or_embedded(spark).url)
    run(
        "ingest-polls",
        "--landing",
        log_dir,
        "--store",
        tmp_path / "store",
        *db_args,
        *trigger_args,
    )
    run("export", "--store", tmp_path / "store", *db_args)
    assert run("read", "health", *db_args) == [
        {"status": "ok", "total_edits_stored": 3}
    ]
    assert [row["wiki"] for row in run("read", "feed", *db_args)] == [
        "dewiki",
        "dewiki",
        "frwiki",
    ]

    sink_args = (
        "--target",
        tmp_path / "changes",
        "--checkpoint",
        tmp_path / "position",
    )
    run("distinct-changes", "--landing", log_dir, *sink_args, *trigger_args)
    assert spark.read.parquet(str(tmp_path / "changes")).count() == 3


def test_load_day_writes_to_persistent_store(spark, run, awkward_dir, tmp_path):
    run(
        "load-day",
        "2024-01-01",
        "--history",
        f"{awkward_dir}/edits.parquet",
        "--store",
        tmp_path,
    )
    assert Store.existing(spark, tmp_path).read(LOAD_LOG).count() == 5
