"""Tests for the message format and transports. Malformed messages and all addresses are synthetic."""

import json
from datetime import datetime

import pytest

from editstream.plans.topic import replay_edits_to_topic
from editstream.schema.tables import EDIT_FIELDS
from editstream.sources import topic
from tests.support import (
    MISSING,
    make_dataset_df,
    at,
    run_duckdb_sql,
    collect_dicts,
    message,
    record,
    values,
)

REJECTED_CASES = [
    (None, "bad_json"),
    (b"", "bad_json"),
    (json.dumps(record()).encode()[:-1], "bad_json"),
    (json.dumps(record()).encode().replace(b"Alpha", b"\xff"), "bad_json"),
    (json.dumps([record()]).encode(), "bad_json"),
    ({}, "event_time"),
    *(
        (record(event_time=time), "event_time")
        for time in (1704067200, 2024, "12:00", "now")
    ),
    (record(event_time="2024-02-30T00:00:00Z", title=None), "event_time"),
    (record(title=None, wiki=None), "title"),
    (record(wiki=MISSING), "wiki"),
    (record(language=None), "language"),
    (record(is_bot="true"), "is_bot"),
    (record(is_new_page=0), "is_new_page"),
]


def make_messages_df(spark, payloads):
    return make_dataset_df(
        spark, "topic_messages", [message(value, arrived=19.5) for value in payloads]
    )


def test_rejected_messages_keep_raw_payload_and_first_failure_reason(spark):
    messages_df = make_messages_df(spark, [value for value, _ in REJECTED_CASES])
    rejected_df = topic.get_rejected_messages(
        topic.decode_messages(messages_df)
    ).orderBy("topic_offset")
    assert values(rejected_df, "value", "reason") == [
        (message(v)["value"], reason) for v, reason in REJECTED_CASES
    ]
    assert topic.decode_edits(messages_df).isEmpty()


def test_invalid_optional_fields_do_not_reject_message(spark):
    payload = record(
        title=1984, wiki="", delta_bytes="large", user_name=MISSING, noise={"title": 1}
    )
    edits_df = topic.decode_edits(make_messages_df(spark, [payload]))
    assert values(
        edits_df, "title", "wiki", "delta_bytes", "user_name", "namespace"
    ) == [("1984", "", None, None, 0)]
    assert values(edits_df, "batch_start", "ingested_at") == [(at(10), at(20))]


def test_timestamps_respect_offsets_and_default_to_utc(spark):
    time_strings = [
        "2024-01-01T02:00:05.25+02",
        "2023-12-31T17:00:05.25-0700",
        "2024-01-01T00:00:05.25",
    ]
    edits_df = topic.decode_edits(
        make_messages_df(spark, [record(event_time=text) for text in time_strings])
    )
    assert values(edits_df, "event_time") == [(at(5.25),)] * 3


def test_replayed_messages_round_trip_to_edits(spark, awkward_dir):
    edits_by_id = {
        row["edit_id"]: row
        for row in run_duckdb_sql(awkward_dir, "FROM edits").to_pylist()
    }
    replayed_rows = collect_dicts(replay_edits_to_topic(spark, awkward_dir))
    assert sorted(row["edit_id"] for row in replayed_rows) == sorted(edits_by_id)
    for row in replayed_rows:
        parsed = json.loads(row["message"])
        parsed["event_time"] = datetime.fromisoformat(parsed["event_time"])
        assert parsed == {
            name: edits_by_id[row["edit_id"]][name] for name in EDIT_FIELDS
        }


def test_parses_topic_addresses():
    assert topic.topic_from_address("/data/topic") == topic.FolderTopic("/data/topic")
    assert topic.topic_from_address("kafka://a:1,b:2/edits") == topic.BrokerTopic(
        "a:1,b:2", "edits"
    )
    with pytest.raises(ValueError):
        topic.topic_from_address("kafka://a:1")


def test_broker_options():
    broker = topic.BrokerTopic("a:1", "edits")
    assert broker.consumer_options["startingOffsets"] == "latest"
    assert broker.consumer_options["failOnDataLoss"] == "false"
    assert broker.producer_options["kafka.compression.type"] == "gzip"


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "edits", 3, 17, at(1))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    messages_df = topic.BrokerTopic.as_messages(kafka_df)
    assert messages_df.dtypes == make_messages_df(spark, []).dtypes
    assert collect_dicts(messages_df) == [
        message(b"{}", arrived=1, partition=3, topic_offset=17)
    ]


def test_parses_iso_8601_basic_format_and_decimal_comma(spark):
    expected_times = {
        "20240101T000005Z": at(5),
        "20240101T0101+0100": at(60),
        "20240101T000005,25": at(5.25),
        "2024-01-01T00:00:05,5Z": at(5.5),
        "20240101": None,
        "20241301T000005Z": None,
        "2024-01-01T00:00:05,Z": None,
    }
    messages_df = make_dataset_df(
        spark, "topic_messages", [message(record(event_time=t)) for t in expected_times]
    )
    assert values(topic.decode_messages(messages_df), "event_time") == [
        (t,) for t in expected_times.values()
    ]


def test_rejects_json_with_trailing_content(spark):
    # Synthetic injection attempts that try to close the parser's JSON wrapper early.
    valid_payload = message(record())["value"]
    suffixes = [
        b",{}]} junk",
        b",{}]}",
        b',{}],"other":[{}',
        b'],"items":[' + valid_payload,
    ]
    messages_df = make_dataset_df(
        spark,
        "topic_messages",
        [message(valid_payload + suffix) for suffix in suffixes],
    )
    assert values(topic.decode_messages(messages_df), "reason") == [("bad_json",)] * 4
