"""Tests for parsing feed frames into edit records. The malformed payloads are synthetic."""

import json

import pytest

from editstream.sources import feed
from tests.support import (
    MISSING,
    make_dataset_df,
    change,
    collect_dicts,
    frame,
    iso_timestamp,
    values,
)

DEFAULT_RECORD = {
    "event_time": iso_timestamp(5),
    "title": "Alpha",
    "wiki": "dewiki",
    "language": "de",
    "user_name": "ann",
    "is_bot": False,
    "is_new_page": False,
    "delta_bytes": 12,
    "comment": "typo",
    "server_url": "https://de.example.org",
    "namespace": 0,
}

# Each case is (overrides to the default payload, expected differences from `DEFAULT_RECORD`).
PUBLISHED_CASES = [
    ({}, {}),
    (
        {"type": "new", "length": {"new": 112}},
        {"is_new_page": True, "delta_bytes": 112},
    ),
    ({"wiki": "wikidatawiki"}, {"wiki": "wikidatawiki", "language": "data"}),
    ({"wiki": "enwiktionary"}, {"wiki": "enwiktionary", "language": "enwiktionary"}),
    ({"wiki": MISSING}, {"wiki": "", "language": "en"}),
    ({"length": MISSING}, {"delta_bytes": 0}),
    ({"length": {"old": 9, "new": None}}, {"delta_bytes": -9}),
    ({"title": MISSING}, {"title": ""}),
    ({"title": None}, {"title": None}),
    ({"title": "1984", "user": "true"}, {"title": "1984", "user_name": "true"}),
    ({"user": MISSING}, {"user_name": ""}),
    ({"user": None}, {"user_name": None}),
    ({"bot": MISSING}, {}),
    ({"bot": None}, {"is_bot": None}),
    ({"comment": None}, {"comment": ""}),
    ({"comment": "🦊" * 201}, {"comment": "🦊" * 200}),
    (
        {"comment": "a\N{LINE SEPARATOR}data: b"},
        {"comment": "a\N{LINE SEPARATOR}data: b"},
    ),
    (
        {"meta": {"dt": "2024-02-30T02:00:05+02:00"}},
        {"event_time": "2024-02-30T02:00:05+02:00"},
    ),
    ({"meta": MISSING}, {"event_time": iso_timestamp(7)}),
    ({"meta": {"dt": ""}, "timestamp": "1704067207"}, {"event_time": iso_timestamp(7)}),
    ({"meta": {"dt": None}, "timestamp": "noon"}, {"event_time": "noon"}),
    ({"meta": {}, "timestamp": 2**62}, {"event_time": str(2**62)}),
    ({"meta": {}, "timestamp": None}, {"event_time": None}),
    ({"meta": MISSING, "timestamp": MISSING}, {"event_time": ""}),
]

SKIPPED_CASES = {
    "no_data": [":ok", "event: message\ndata:", "data: ", ""],
    "bad_json": [
        "data: {bad",
        "data: null",
        "data: [1]",
        f"data: [{json.dumps(change())}]",
        f"data: {json.dumps(change())} and more",
        f"data: {json.dumps(change())[:-1]}",
        'data: {"type":"edit","namespace":0,"title":"\\q}',
    ],
    "other_type": [
        change(type=change_type) for change_type in ("log", "Edit", None, MISSING, 1)
    ],
    "other_namespace": [
        change(namespace=namespace) for namespace in (4, "0", False, None, MISSING)
    ],
    "bad_field": [
        *(change(**{name: None}) for name in ("meta", "wiki", "length")),
        *(change(title=title) for title in (1984, -1.5, True, [], {"a": 1})),
        change(namespace=0.0),
        change(bot="true"),
        change(meta={"dt": 2024}),
        change(meta=[]),
        change(timestamp=False),
        change(length={"new": "12"}),
        change(length={"old": 2**31}),
    ],
}


def make_frames_df(spark, contents):
    return make_dataset_df(
        spark, "feed_frames", [frame(content) for content in contents]
    )


def test_published_records(spark):
    frames_df = make_frames_df(
        spark, [change(**overrides) for overrides, _ in PUBLISHED_CASES]
    )
    records_df = (
        feed.normalize_changes(frames_df)
        .orderBy("frame_id")
        .drop("frame_id", "received_at")
    )
    assert collect_dicts(records_df) == [
        DEFAULT_RECORD | expected for _, expected in PUBLISHED_CASES
    ]


@pytest.mark.parametrize("outcome", SKIPPED_CASES)
def test_skipped_frames_are_labeled_with_skip_reason(spark, outcome):
    frames_df = make_frames_df(spark, SKIPPED_CASES[outcome])
    assert (
        values(feed.classify_frames(frames_df), "outcome")
        == [(outcome,)] * frames_df.count()
    )
    assert feed.normalize_changes(frames_df).isEmpty()


def test_type_and_namespace_filters_are_configurable(spark):
    frames_df = make_frames_df(spark, [change(), change(type="log", namespace=4)])
    filtered_df = feed.normalize_changes(
        frames_df, types=["log"], namespaces=[0, 4], comment_length=2
    )
    assert values(filtered_df, "namespace", "comment") == [(4, "ty")]


def test_capture_round_trip_preserves_payloads(spark, tmp_path):
    contents = [
        ":ok",
        "data:a\nid: 1\ndata:  b ",
        *["data: x\ry"] * 2,
        "data:",
        "\ndata: z\n",
    ]
    feed.write_capture(make_frames_df(spark, contents).coalesce(1), str(tmp_path))
    actual = values(
        feed.extract_payloads(feed.read_capture(spark, str(tmp_path))),
        "payload",
        "data_lines",
    )
    assert sorted(actual) == [("a\n b ", 2), ("x\ry", 1), ("x\ry", 1), ("z", 1)]
