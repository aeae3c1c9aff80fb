"""Small edge-case datasets with ties, boundary timestamps, nulls, near-duplicates and duplicates.

All data, including the malformed payloads, is synthetic. Events span midnight, and timestamps use
a coarse grid so that many fall exactly on a window boundary.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    MISSING,
    change,
    edit,
    frame,
    iso_timestamp,
    make_polled_change,
    message,
    with_serial_numbers,
    page,
    record,
)

NEAR_DUPLICATE_TITLES = ["hot", "Hot ", "Café", "Cafe\N{COMBINING ACUTE ACCENT}"]
TITLES = (
    ["Hot"] * 6
    + NEAR_DUPLICATE_TITLES
    + ["", "🦊", "\N{FULLWIDTH TILDE}", 'a"b\\c\nd', "42"]
)
WIKIS = ["enwiki"] * 4 + ["dewiki", "wikifactswiki", ""]
USERS = ["ann"] * 3 + ["Ann", "bob", "bob", "192.0.2.7", "猫", "", None]
DELTAS = [7, -7] * 4 + [0, None, 2**31 - 1, -(2**31)]
DELAYS = [0] * 12 + [50, 60, 3590, 90_000, -120]

MALFORMED_JSON = [
    "",
    "{",
    '{"type":"edit"',
    "[1,2]",
    "[{}]",
    "null",
    "17",
    "{'a':1}",
    "{}{}",
    "{},{}",
]


def _generate_timestamps(rng, count):
    """Return (event, arrival) times in seconds for steady and bursty traffic, in arrival order."""
    burst_starts = [-3600, -10, 55, 115, 1800, 3595, 5390]
    event_times = [
        rng.randrange(-60, 90) * 60 + rng.choice([0, 0, 30, 59.999999])
        for _ in range(count)
    ]
    event_times += [
        start + rng.choice([0, 1, 4, 5, 10])
        for start in burst_starts
        for _ in range(count // 5)
    ]
    time_pairs = [(time, min(time + rng.choice(DELAYS), 5400)) for time in event_times]
    return sorted(time_pairs, key=lambda pair: pair[1])


def _generate_edit_fields(rng):
    wiki = rng.choice(WIKIS)
    return {
        "title": rng.choice(TITLES),
        "wiki": wiki,
        "language": wiki[:2],
        "user_name": rng.choice(USERS),
        "is_bot": rng.random() < 0.3,
        "is_new_page": rng.random() < 0.05,
        "delta_bytes": rng.choice(DELTAS),
        "comment": rng.choice(["", None, "trailing  ", "🦊" * 200]),
    }


def edits(rng):
    rows = [
        edit(event_time, arrival_time, **_generate_edit_fields(rng))
        for event_time, arrival_time in _generate_timestamps(rng, 500)
    ]
    edit_war_rows = [
        edit(
            step * 1800 - 3600,
            title="Disputed",
            user_name=user,
            delta_bytes=9 * (-1) ** step,
        )
        for step, user in enumerate(["ann", "bob", "ann", "猫", "猫"])
    ]
    return rows + rng.sample(rows, 30) + edit_war_rows + [edit(-200_000, arrived=0)]


def topic_messages(rng):
    mutations = [
        {name: value}
        for name in record()
        for value in (None, MISSING, 17 if name != "namespace" else "main")
    ]
    mutations += [{"event_time": text} for text in ("", "2024", "2024-02-30T00:00:00Z")]
    mutations += [{"event_time": "2024-01-01T05:30:00+05:30"}, {"delta_bytes": 2**31}]
    rows = []
    for index, (event_time, arrival_time) in enumerate(_generate_timestamps(rng, 500)):
        value = record(
            event_time,
            **_generate_edit_fields(rng)
            | (rng.choice(mutations) if rng.random() < 0.12 else {}),
        )
        if rng.random() < 0.04:
            value = rng.choice(
                [None, b"\xff\xfe", *(text.encode() for text in MALFORMED_JSON)]
            )
        offset = index + 65_000 + (200_000 if index > 900 else 0)
        rows.append(
            message(value, arrival_time, rng.choice([0, 0, 0, 1]), topic_offset=offset)
        )
    return rows


def feed_frames(rng):
    mutations = [
        {name: value}
        for name in change()
        for value in (None, MISSING, 1.5, "x", [], True)
    ]
    mutations += [{"meta": {"dt": dt}} for dt in (None, "", 5, "never")]
    mutations += [{"length": {"new": size}} for size in (None, "large", 2**31, 3)]
    rows = []
    for event_time, arrival_time in _generate_timestamps(rng, 500):
        fields = _generate_edit_fields(rng)
        base_fields = {
            "type": rng.choice(["edit"] * 6 + ["new", "log"]),
            "title": fields["title"],
            "wiki": fields["wiki"],
            "user": fields["user_name"],
            "comment": rng.choice(["", "[[link]]", "true", "a data: b", "🦊" * 201]),
            "meta": {"dt": iso_timestamp(event_time)},
        }
        payload = change(
            **base_fields | (rng.choice(mutations) if rng.random() < 0.25 else {})
        )
        if rng.random() < 0.06:
            multiline_payload = "data:" + json.dumps(payload).replace(
                ", ", ",\ndata: ", 1
            )
            malformed_payloads = (f"data: {text}" for text in MALFORMED_JSON)
            payload = rng.choice(
                [":ok", "data:", multiline_payload, *malformed_payloads]
            )
        rows.append(frame(payload, arrival_time))
    return rows


def poll_pages(rng):
    mutations = [
        {name: value} for name in make_polled_change() for value in (None, MISSING)
    ]
    mutations += [
        {"timestamp": "soon"},
        {"timestamp": iso_timestamp(-3600)},
        {"timestamp": iso_timestamp(-90_000)},
    ]
    failure_bodies = [
        None,
        '{"error":{}}',
        '{"query":{}}',
        '{"query":{"recentchanges":[{}',
        [],
    ]
    history = {"en": [], "de": []}
    rows = []
    for poll_time in sorted(
        rng.choice([0, 7200]) + rng.randrange(-9, 9) * 10 for _ in range(70)
    ):
        lang = rng.choice(list(history))
        for _ in range(rng.choice([0, 3, 8, 8, 60])):
            base_fields = {
                "type": rng.choice(["edit", "edit", "new"]),
                "title": rng.choice(TITLES),
                "user": rng.choice(USERS),
                "flags": rng.choice(["", "minor|bot", ["minor"], ["minor", "bot"]]),
                "comment": rng.choice(["", "🦊" * 501]),
            }
            mutation = rng.choice(mutations) if rng.random() < 0.03 else {}
            history[lang].insert(
                0,
                make_polled_change(
                    poll_time - rng.randrange(8), **base_fields | mutation
                ),
            )
        body = rng.choice(failure_bodies) if rng.random() < 0.15 else history[lang][:50]
        rows.append(
            page(body, poll_time, lang, status=rng.choice([200] * 12 + [503, None]))
        )
    rows = with_serial_numbers("poll_pages", rows)
    return sorted(rows + rng.sample(rows, 8), key=lambda row: row["poll_id"])


def events(rng):
    timestamps = [
        datetime(2024, 3, 10, 1) + timedelta(minutes=20 * step) for step in range(9)
    ]
    return [
        {
            "event_id": rng.randrange(40),
            "ts": rng.choice([*timestamps, None]),
            "user_id": rng.choice([1, 2, 3, None]),
            "event_type": rng.choice(["view", "view", "View", "", None]),
        }
        for _ in range(80)
    ]


def generate_datasets(seed=0):
    builders = (edits, topic_messages, feed_frames, poll_pages, events)
    return {build.__name__: build(random.Random(seed)) for build in builders}
