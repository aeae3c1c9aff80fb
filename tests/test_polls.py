"""Tests for parsing poll responses into edits. The malformed responses are synthetic."""

from editstream.reports.ingest import poll_coverage
from editstream.sources import polls
from tests.support import MISSING, make_dataset_df, at, make_polled_change, page, values


def make_pages_df(spark, *pages):
    return make_dataset_df(spark, "poll_pages", pages)


def pages_to_edits(spark, *pages):
    changes_df = polls.deduplicate_changes(
        polls.extract_changes(make_pages_df(spark, *pages))
    )
    return polls.normalize_polled(changes_df).orderBy("edit_id")


def test_failed_and_malformed_responses_produce_no_edits(spark):
    valid_body = page([make_polled_change()])["body"]
    failed_pages = [
        page(valid_body, status=429),
        page(valid_body, status=None),
        page(valid_body[:-1]),
        page("{}"),
    ]
    assert pages_to_edits(spark, *failed_pages, page(None)).isEmpty()


def test_deduplication_keeps_earliest_poll_time(spark):
    duplicates = [make_polled_change(user="ann"), make_polled_change(user="bob")]
    edits_df = pages_to_edits(
        spark,
        page(duplicates, polled=20),
        page(duplicates, polled=10),
        page(duplicates, 30, lang="de"),
    )
    assert values(edits_df, "poll_id", "event_time", "wiki", "user_name") == [
        (1, at(10), "enwiki", "ann"),
        (2, at(30), "dewiki", "ann"),
    ]


def test_missing_and_null_titles_deduplicate_separately_from_empty_title(spark):
    edits_df = pages_to_edits(
        spark, page([make_polled_change(title=title) for title in (MISSING, None, "")])
    )
    assert values(edits_df, "list_position", "title") == [(0, ""), (2, "")]


def test_bot_flag_is_parsed_from_string_or_list(spark):
    bot_flags = ["bot", "minor|bot", ["minor", "bot"]]
    non_bot_flags = ["minor", [], ["robot"], None, MISSING]
    changes = [
        make_polled_change(second, flags=flags)
        for second, flags in enumerate(bot_flags + non_bot_flags)
    ]
    assert (
        values(pages_to_edits(spark, page(changes)), "is_bot")
        == [(True,)] * 3 + [(False,)] * 5
    )


def test_fills_defaults_and_truncates_comments(spark):
    edits_df = pages_to_edits(
        spark,
        page([{}, make_polled_change(type="new", oldlen=None, comment="🦊" * 501)]),
    )
    assert values(edits_df, "user_name", "is_new_page", "delta_bytes", "comment") == [
        ("", False, 0, ""),
        ("ann", True, 13, "🦊" * 500),
    ]


def test_malformed_change_does_not_invalidate_page(spark):
    malformed_changes = [
        make_polled_change(0, oldlen="large"),
        make_polled_change(1, newlen={"a": [1]}),
        make_polled_change(2, newlen=2**40),
    ]
    edits_df = pages_to_edits(
        spark, page([*malformed_changes, None, make_polled_change(4)])
    )
    assert values(edits_df, "delta_bytes") == [(13,), (-10,), (-10,), (0,), (3,)]


def test_non_array_changes_count_as_failed_poll(spark):
    bodies = [
        f'{{"query":{{"recentchanges":{value}}}}}'
        for value in ('"x"', "{}", "null", "7")
    ]
    coverage_df = poll_coverage(
        make_pages_df(spark, *map(page, bodies), page('{"query":[]}'))
    )
    assert values(coverage_df, "polls", "failed_polls") == [(5, 5)]


def test_full_page_is_overrun_only_without_overlap_with_earlier_pages(spark):
    full_pages = [
        page([make_polled_change(start + n) for n in range(50)], polled=start)
        for start in (0, 49, 200)
    ]
    coverage_df = poll_coverage(
        make_pages_df(spark, *full_pages, page([]), page('{"query":{}}'))
    )
    assert values(coverage_df, *coverage_df.columns[2:]) == [(5, 1, 150, 149, 2)]


def test_non_object_items_keep_position_and_do_not_fail_poll(spark):
    items = [make_polled_change(n, flags=["bot"]) for n in range(46)]
    items[3:3] = ["x", 7, [make_polled_change(90)], '{"title": "quoted"}']
    pages_df = make_pages_df(spark, page(items))
    changes_df = polls.extract_changes(pages_df).orderBy("list_position")
    valid_row = ("Alpha", 13, True)
    blank_row = (None, None, False)
    assert (
        values(changes_df, "title", "newlen", "is_bot")
        == [valid_row] * 3 + [blank_row] * 4 + [valid_row] * 43
    )
    assert values(poll_coverage(pages_df), "polls", "failed_polls") == [(1, 0)]
