"""Run ingest jobs, maintenance jobs, dashboard queries and reports from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from editstream import plans
from editstream.functions.times import format_iso_timestamp
from editstream.jobs import feeds, rebuild, scheduled, upkeep
from editstream.operators.spikes import (
    ALERT_TTL_MINUTES,
    BATCH_MIN_EDITS,
    MINUTE_MIN_EDITS,
)
from editstream.reports import dashboard
from editstream.schema.tables import EDITS
from editstream.session import build_session
from editstream.sources import feed, polls
from editstream.sources.database import Database
from editstream.sources.folders import comfortable_read_bytes, stream_folder
from editstream.sources.topic import decode_edits, edits_to_messages, topic_from_address
from editstream.store.compaction import compact
from editstream.store.relational import DatabaseTables
from editstream.store.snapshot import Snapshot
from editstream.store.store import Store
from editstream.streaming.alerts import start_alert_lifecycle
from editstream.streaming.changes import start_distinct_changes
from editstream.streaming.languages import start_rolling_languages
from editstream.streaming.minutes import start_minute_stats
from editstream.streaming.poll_ingest import start_poll_ingest
from editstream.streaming.producer import start_producer
from editstream.streaming.responses import start_new_page_responses
from editstream.streaming.runner import AVAILABLE_NOW, TRIGGER
from editstream.streaming.system import catch_up
from editstream.streaming.topic_ingest import start_topic_ingest

Options = argparse.Namespace

MAX_PRINTED_ROWS = 10_000

_CONSUMER_STARTERS = {
    "minute-stats": start_minute_stats,
    "languages": start_rolling_languages,
    "alerts": start_alert_lifecycle,
    "responses": start_new_page_responses,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `editstream.plans` that accept `data_dir`, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _read_frame_stream(spark: SparkSession, options: Options) -> DataFrame:
    if options.capture:
        return feed.stream_capture(spark, options.frames)
    return stream_folder(
        spark, options.frames, feed.FRAME_SCHEMA, comfortable_read_bytes(spark)
    )


def _read_poll_stream(spark: SparkSession, options: Options) -> DataFrame:
    def read_landing_dir(path: str) -> DataFrame:
        return stream_folder(
            spark, path, polls.PAGE_SCHEMA, comfortable_read_bytes(spark)
        )

    streams_by_lang = {
        lang: read_landing_dir(f"{options.landing}/{lang}")
        for lang in options.languages
    }
    return (
        polls.union_feeds(streams_by_lang)
        if streams_by_lang
        else read_landing_dir(options.landing)
    )


def _get_database_tables(spark: SparkSession, options: Options) -> DatabaseTables:
    return DatabaseTables(
        spark, Database.from_settings(spark, options.database, options.user)
    )


def _get_optional_database_tables(
    spark: SparkSession, options: Options
) -> DatabaseTables | None:
    return _get_database_tables(spark, options) if options.database else None


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish article edits from the change feed to the topic."""
    frames = _read_frame_stream(spark, options)
    topic = topic_from_address(options.topic)
    start_producer(
        frames, topic, options.checkpoint, options.trigger
    ).awaitTermination()


def _ingest_topic(spark: SparkSession, options: Options) -> None:
    """Stream edits from the topic into the four dashboard tables."""
    messages = topic_from_address(options.topic, options.starting_offsets).stream(spark)
    store = Store(spark, options.store)
    mirror = _get_optional_database_tables(spark, options)
    query = start_topic_ingest(
        messages, store, options.trigger, options.min_edits, mirror
    )
    query.awaitTermination()


def _consume(spark: SparkSession, options: Options) -> None:
    """Stream from the topic into one of the additional tables, in a dedicated store."""
    messages = topic_from_address(options.topic, options.starting_offsets).stream(spark)
    start_job = _CONSUMER_STARTERS[options.job]
    stream = messages if start_job is start_alert_lifecycle else decode_edits(messages)
    start_job(
        stream, Store(spark, options.store), trigger=options.trigger
    ).awaitTermination()


def _ingest_polls(spark: SparkSession, options: Options) -> None:
    """Stream poll responses from the landing directory into the four dashboard tables."""
    pages = _read_poll_stream(spark, options)
    store = Store(spark, options.store)
    mirror = _get_optional_database_tables(spark, options)
    start_poll_ingest(
        pages, store, options.trigger, options.min_edits, mirror
    ).awaitTermination()


def _distinct_changes(spark: SparkSession, options: Options) -> None:
    """Append deduplicated polled changes to a directory, retaining state for one hour."""
    paths = options.target, options.checkpoint
    query = start_distinct_changes(
        _read_poll_stream(spark, options), *paths, trigger=options.trigger
    )
    query.awaitTermination()


def _merge_feeds(spark: SparkSession, options: Options) -> None:
    """Merge the responses of wikis that landed apart into one log that ingest-polls reads."""
    feeds.merge_feeds(
        spark, dict(pair.split("=", 1) for pair in options.feeds), options.target
    )


def _catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Publish and ingest all available data, then list the most-edited articles."""
    topic = topic_from_address(options.topic, "earliest")
    store = Store(spark, options.store)
    return catch_up(_read_frame_stream(spark, options), topic, store, options.as_of)


def _read(spark: SparkSession, options: Options) -> DataFrame:
    """Run a dashboard query against a store, or the database if no store is given."""
    source = (
        Store.existing(spark, options.store)
        if options.store
        else _get_database_tables(spark, options)
    )
    return dashboard.read(
        source, options.name, options.as_of, options.minutes, options.limit
    )


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run parameterised SQL on a store's dashboard tables, or the database if no store is given."""
    if options.store:
        snapshot = Snapshot.of_store(Store.existing(spark, options.store))
    else:
        snapshot = _get_database_tables(spark, options).snapshot()
    return snapshot.sql(
        options.text, dict(pair.split("=", 1) for pair in options.parameters)
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query on a data directory or a store."""
    return get_named_queries()[options.name](spark, options.data)


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Create the four dashboard tables and populate them from an edit history."""
    rebuild.rebuild_store(
        Store(spark, options.store), spark.read.parquet(options.history)
    )


def _load_day(spark: SparkSession, options: Options) -> None:
    """Load the edits for one ingestion date into a store's tables and log the load."""
    source = spark.read.parquet(options.history)
    scheduled.load_day(Store(spark, options.store), source, options.date)


def _expire_alerts(spark: SparkSession, options: Options) -> None:
    """Deactivate alerts that have exceeded their TTL."""
    upkeep.expire_alerts(
        Store.existing(spark, options.store), options.as_of, options.minutes
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact small files in partitions before the cutoff date."""
    compact(
        Store.existing(spark, options.store), options.before or datetime.now(UTC).date()
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill a store's edits and rollups with changes captured only by the poller."""
    store = Store.existing(spark, options.store)
    pages = spark.read.schema(polls.PAGE_SCHEMA).parquet(options.landing)
    upkeep.backfill_from_polls(store, pages)


def _replay(spark: SparkSession, options: Options) -> None:
    """Republish a store's edits to a topic."""
    edits = Store.existing(spark, options.store).read(EDITS)
    topic_from_address(options.topic).publish(edits_to_messages(edits))


def _export(spark: SparkSession, options: Options) -> None:
    """Upsert all rows from a store's four dashboard tables into the database."""
    snapshot = Snapshot.of_store(Store.existing(spark, options.store))
    _get_database_tables(spark, options).create().write(snapshot)


def _make_option(name: str, help_text: str, **kwargs) -> tuple[str, dict]:
    return name, {"help": help_text, **kwargs}


def _build_parser() -> argparse.ArgumentParser:
    store = _make_option("--store", "the store's folder", required=True)
    topic = _make_option(
        "--topic", "kafka://host:port/name, or a folder", required=True
    )
    frames = _make_option(
        "--frames", "the folder in which feed frames land", required=True
    )
    capture = _make_option(
        "--capture", "the frames are text files, not Parquet", action="store_true"
    )
    landing = _make_option(
        "--landing", "the folder in which poll responses land", required=True
    )
    trigger = _make_option(
        "--trigger", f"an interval, or {AVAILABLE_NOW}", default=TRIGGER
    )
    offsets = _make_option(
        "--starting-offsets", "where a new job starts on a broker", default="latest"
    )
    as_of = _make_option(
        "--as-of", "an ISO 8601 time; default now", type=datetime.fromisoformat
    )
    output = _make_option(
        "--output", "a new folder for the result as Parquet; default print as JSON"
    )
    checkpoint = _make_option(
        "--checkpoint", "where the job keeps its position", required=True
    )
    history = _make_option("--history", "Parquet files of edits", required=True)
    languages = _make_option(
        "--languages", "subfolders, if each wiki lands apart", nargs="+", default=[]
    )
    target = _make_option("--target", "the folder to write to", required=True)
    database = [
        _make_option(
            "--database",
            "a JDBC address; set spark.editstream.database.password if needed",
        ),
        _make_option("--user", "the database account"),
    ]
    source = [
        _make_option("--store", "the store's folder, unless a database is read"),
        *database,
    ]
    commands = {
        _publish: [frames, capture, topic, trigger, checkpoint],
        _ingest_topic: [
            topic,
            store,
            trigger,
            offsets,
            *database,
            _make_option(
                "--min-edits",
                "a spike's edits per batch",
                type=int,
                default=BATCH_MIN_EDITS,
            ),
        ],
        _consume: [
            _make_option("job", "the table", choices=_CONSUMER_STARTERS),
            topic,
            store,
            trigger,
            offsets,
        ],
        _ingest_polls: [
            landing,
            store,
            trigger,
            languages,
            *database,
            _make_option(
                "--min-edits",
                "a spike's edits a minute",
                type=int,
                default=MINUTE_MIN_EDITS,
            ),
        ],
        _distinct_changes: [landing, languages, target, checkpoint, trigger],
        _merge_feeds: [_make_option("feeds", "language=folder", nargs="+"), target],
        _catch_up: [frames, capture, topic, store, as_of, output],
        _read: [
            _make_option("name", "what to read", choices=dashboard.READS),
            *source,
            as_of,
            _make_option("--minutes", "how far to look back", type=float),
            _make_option("--limit", "how many rows to list", type=int),
            output,
        ],
        _sql: [
            _make_option("text", "the statement, with :name for each parameter"),
            _make_option("parameters", "name=value", nargs="*"),
            *source,
            output,
        ],
        _query: [
            _make_option(
                "name",
                "one of %(choices)s",
                choices=sorted(get_named_queries()),
                metavar="name",
            ),
            _make_option(
                "--data", "a folder of <dataset>.parquet, or a store", required=True
            ),
            output,
        ],
        _rebuild: [history, store],
        _load_day: [
            _make_option("date", "the UTC date", type=date.fromisoformat),
            history,
            store,
        ],
        _expire_alerts: [
            store,
            as_of,
            _make_option(
                "--minutes", "the time to live", type=float, default=ALERT_TTL_MINUTES
            ),
        ],
        _compact: [
            store,
            _make_option("--before", "a date; default today", type=date.fromisoformat),
        ],
        _backfill: [landing, store],
        _replay: [store, topic],
        _export: [store, *database],
    }
    parser = argparse.ArgumentParser(prog="editstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in commands.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def print_json_lines(rows: DataFrame) -> None:
    """Print rows as JSON Lines with ISO 8601 timestamps. Exit if over `MAX_PRINTED_ROWS` rows."""
    timestamp_cols = {
        name: format_iso_timestamp(name)
        for name, dtype in rows.dtypes
        if dtype == "timestamp"
    }
    json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
    lines = rows.withColumns(timestamp_cols).select(json_col).take(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"the result has over {MAX_PRINTED_ROWS} rows; write it with --output"
        )
    for (line,) in lines:
        print(line)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("editstream").setLevel(logging.INFO)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        print_json_lines(result)
