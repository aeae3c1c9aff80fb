"""Boundary tests for each report, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from editstream.plans import dashboard, editors, spikes, topic, traffic
from tests.support import at, edit, message, values, write_datasets

HOUR, DAY = 3600, 86_400


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, columns, edits=(), **datasets):
        result_df = query(spark, write_datasets(tmp_path, edits=edits, **datasets))
        return sorted(
            values(result_df, *columns.split()), key=lambda row: list(map(str, row))
        )

    return run_query


def test_edit_war_requires_three_consecutive_reverts_each_within_thirty_minutes(answer):
    def make_revert_chain(title, times, users="abab"):
        revisions = zip(times, users, (5, -5, 5, -5))
        return [
            edit(t, title=title, user_name=user, delta_bytes=size)
            for t, user, size in revisions
        ]

    rows = make_revert_chain("war", (0, 1800, 3600, 3600), "abcb") + make_revert_chain(
        "short", (0, 1, 2)
    )
    rows += make_revert_chain("slow", (0, 1, 2, 1803)) + make_revert_chain(
        "self", (0, 1, 2, 3), "abba"
    )
    rows += make_revert_chain("nameless", (0, 1, 2, 3), ["a", "", "a", "b"])
    actual = answer(
        editors.edit_wars, "first_edit_id title ended_at undos editors bytes", rows
    )
    assert actual == [(0, "war", at(3600), 3, 3, 5)]


def test_session_continues_after_gap_of_exactly_thirty_minutes(answer):
    rows = [
        edit(-900),
        edit(900, wiki="dewiki", is_bot=True, delta_bytes=None),
        edit(2701),
    ]
    rows += [edit(user_name=""), edit(user_name=None)]
    columns = "session_start session_end edits bot_edits articles wikis net_bytes"
    assert answer(editors.editor_sessions, columns, rows) == [
        (at(-900), at(900), 2, 1, 2, 2, 1),
        (at(2701), at(2701), 1, 0, 1, 1, 1),
    ]


def test_followup_window_is_one_hour_inclusive_from_first_creation(answer):
    rows = [
        edit(20, is_new_page=True, user_name="second"),
        edit(10, is_new_page=True),
        edit(10),
    ]
    rows += [edit(time, user_name="bob") for time in (9, 10 + HOUR, 11 + HOUR)]
    rows += [edit(30, user_name=""), edit(0, title="Beta", is_new_page=True)]
    columns = "title creator followups followup_bytes other_editors first_response_at"
    assert answer(editors.new_page_followup, columns, rows) == [
        ("Alpha", "ann", 3, 3, 1, at(10 + HOUR)),
        ("Beta", "ann", 0, 0, 0, None),
    ]


def test_editor_share_is_relative_to_all_edits_with_same_bot_flag(answer):
    rows = [edit(user_name=name) for name in ("ann", "Bob", "", None)] + [
        edit(is_bot=True)
    ]
    assert answer(
        editors.top_editors_per_wiki, "is_bot place user_name share", rows
    ) == [
        (False, 1, "Bob", 0.25),
        (False, 2, "ann", 0.25),
        (True, 1, "ann", 1.0),
    ]


def test_sliding_bursts_flag_cross_batch_misses_and_exclude_ten_second_boundary(answer):
    rows = (
        [edit(5)] * 6
        + [edit(14)] * 5
        + [edit(5, title="Beta"), edit(15, title="Beta")] * 6
    )
    actual = answer(
        spikes.sliding_bursts, "title first_at peak_edits batch_peak missed", rows
    )
    assert actual == [("Alpha", at(14), 11, 5, True)]


def test_spike_context_windows_include_only_outer_bounds(answer):
    rows = [edit(1000, user_name="bob"), edit(1002, is_bot=True)] * 3
    rows += [edit(1001, user_name="")] * 5 + [edit(1000, arrived=5000)]
    rows += [edit(time) for time in (99, 100, 1010, 1902, 1903)]
    columns = "detected_at edits_in_window bot_edits editors top_editor edits_before edits_after"
    assert answer(spikes.spike_context, columns, rows) == [
        (at(1010), 11, 3, 2, "ann", 1, 2)
    ]


def test_spike_episode_spans_midnight_and_ends_below_threshold(answer):
    edits_per_minute = {-1: 6, 0: 6, 1: 4, 2: 5}
    rows = [
        edit(60 * minute)
        for minute, count in edits_per_minute.items()
        for _ in range(count)
    ]
    assert answer(
        spikes.spike_episodes, "started_at ended_at minutes edits peak_at", rows
    ) == [
        (at(-60), at(60), 2, 12, at(-60)),
        (at(120), at(180), 1, 5, at(120)),
    ]


def test_baseline_is_mean_of_previous_twelve_windows(answer):
    rows = [edit(-1)] * 11 + [edit(0)] * 6 + [edit(HOUR)] * 11 + [edit(2 * HOUR)] * 10
    assert answer(
        spikes.spike_baseline_ratio, "window_start baseline_avg spike_ratio", rows
    ) == [
        (at(-300), 0, None),
        (at(HOUR), 0.5, 22),
    ]


def test_cross_wiki_spikes_require_same_clock_hour(answer):
    onsets = {"frwiki": 60, "dewiki": 119, "enwiki": 3599, "jawiki": 3600}
    rows = [
        edit(t, wiki=wiki, title=title)
        for wiki, t in onsets.items()
        for title in ("A", "")
    ]
    columns = "title wikis first_wiki first_onset last_onset spike_edits"
    actual = answer(
        spikes.cross_wiki_spikes, columns, rows * 5 + [edit(0, title="A")] * 4
    )
    assert actual == [("A", 3, "dewiki", at(60), at(3540), 15)]


def test_threshold_sweep_counts_groups_at_or_above_each_threshold(answer):
    rows = [edit(0, is_bot=True), edit(10)] * 2
    columns = "scope min_edits spikes articles edits_covered bot_led_spikes"
    actual = answer(spikes.spike_threshold_sweep, columns, rows)
    assert len(actual) == 38
    assert [row for row in actual if any(row[2:])] == [
        ("batch", 2, 2, 1, 4, 1),
        *(("minute", threshold, 1, 1, 4, 0) for threshold in (2, 3, 4)),
    ]


def test_event_log_crosses_spike_threshold_at_fifth_event(answer):
    def to_naive_datetime(seconds):
        return at(seconds).replace(tzinfo=None)

    user_by_time = {0: 1, 7: 1, 8: None, 9: 2, 10: 2, HOUR: 1}
    events = [
        {"ts": to_naive_datetime(t), "user_id": user_by_time[t], "event_type": "view"}
        for t in [7, *user_by_time]
    ]
    events += [{"ts": to_naive_datetime(0)}, {"event_type": "view"}]
    columns = "window_start event_count unique_users is_spike crossed_at"
    assert answer(spikes.event_log_bursts, columns, events=events) == [
        (to_naive_datetime(0), 6, 2, True, to_naive_datetime(9)),
        (to_naive_datetime(HOUR), 1, 1, False, None),
    ]


def test_ingest_gap_exceeds_one_minute_and_counts_recovered_edits_strictly_inside(
    answer,
):
    rows = [edit(0), edit(60), edit(70, arrived=130), edit(71, arrived=130)]
    rows += [edit(139, arrived=150), edit(140, arrived=150)]
    columns = "silent_from resumed_at silent_seconds resume_edits recovered_edits"
    assert answer(traffic.ingest_silences, columns, rows) == [
        (at(70), at(140), 70, 2, 2)
    ]


def test_running_totals_by_batch_and_wiki(answer):
    rows = [edit(0), edit(0), edit(0, wiki="dewiki"), edit(50)]
    columns = "batch_id wiki edits batch_edits running_total wiki_running_total"
    assert answer(traffic.ingest_metrics, columns, rows) == [
        (0, "dewiki", 1, 3, 3, 1),
        (0, "enwiki", 2, 3, 3, 2),
        (5, "enwiki", 1, 1, 4, 3),
    ]


def test_offset_gaps_are_detected_per_partition(answer):
    partition_offsets = [(0, 3), (0, 4), (0, 8), (1, 5), (1, 6)]
    messages = [
        message(None, offset, partition, topic_offset=offset)
        for partition, offset in partition_offsets
    ]
    columns = (
        "topic_partition first_missing last_missing lost_messages before_at after_at"
    )
    actual = answer(topic.topic_offset_gaps, columns, topic_messages=messages)
    assert actual == [(0, 5, 7, 3, at(4), at(8))]


def test_distinct_counts_are_not_additive_across_grouping_levels(answer):
    rows = [edit(0), edit(DAY), edit(DAY, user_name=""), edit(DAY - 1, user_name=None)]
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    columns = "level event_date wiki total_edits unique_editors articles"
    assert answer(traffic.activity_summary, columns, rows) == [
        ("all", None, None, 4, 2, 1),
        ("date", first_day, None, 2, 1, 1),
        ("date", second_day, None, 2, 2, 1),
        ("date_wiki", first_day, "enwiki", 2, 1, 1),
        ("date_wiki", second_day, "enwiki", 2, 2, 1),
        ("wiki", None, "enwiki", 4, 2, 1),
    ]


def test_adaptive_baseline_caps_spikes_and_decays_on_empty_windows(answer):
    rows = [edit(0)] + [edit(300)] * 10 + [edit(900)]
    baseline = 0.9 * (0.9 * 1 + 0.1 * (3 * 1 + 1))
    assert answer(
        traffic.adaptive_wiki_baseline, "window_start baseline ratio", rows
    ) == [
        (at(0), 1, 1),
        (at(300), 1, 10),
        (at(900), pytest.approx(baseline), pytest.approx(1 / baseline)),
    ]


def test_rolling_velocity_uses_thirty_minute_window(answer):
    rows = [edit(0, is_bot=True), edit(59), edit(40 * 60)]
    columns = "window_start minute_edits total_30 bot_share"
    assert answer(traffic.rolling_edit_velocity, columns, rows) == [
        (at(0), 2, 2, 0.5),
        *((at(60 * minute), 0, 2, 0.5) for minute in range(1, 30)),
        (at(40 * 60), 1, 1, 0),
    ]


def test_growth_is_relative_to_same_hour_of_previous_day(answer):
    rows = [
        edit(0),
        edit(HOUR - 1),
        edit(HOUR, language="de"),
        edit(DAY, language="de"),
    ]
    columns = "hour_start language share day_before_count growth"
    assert answer(traffic.language_share_trend, columns, rows + [edit(DAY)] * 3) == [
        (at(0), "en", 1, 0, None),
        (at(HOUR), "de", 1, 0, None),
        (at(DAY), "de", 0.25, 0, None),
        (at(DAY), "en", 0.75, 2, 1.5),
    ]


def test_article_ranking_uses_trailing_fifteen_minute_window(answer):
    rows = [edit(0), edit(300, title="Beta"), edit(599, title="Beta")]
    assert answer(
        traffic.top_articles_history, "as_of place title previous_place", rows
    ) == [
        (at(300), 1, "Alpha", None),
        (at(600), 1, "Beta", None),
        (at(600), 2, "Alpha", 1),
        (at(900), 1, "Beta", 1),
        (at(900), 2, "Alpha", 2),
        (at(1200), 1, "Beta", 1),
    ]


def test_editor_split_includes_zero_count_category(answer):
    rows = [edit(0), edit(HOUR, is_bot=True), edit(HOUR, is_bot=True)]
    assert answer(dashboard.editor_split, "name value", rows) == [
        ("Bot", 2),
        ("Human", 0),
    ]
