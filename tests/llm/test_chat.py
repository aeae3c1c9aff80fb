"""Tests for conversation formatting. All conversations are synthetic."""

import random

import pytest

from editstream.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import (
    to_sorted_tuples,
    uses_python_udf,
    with_conflicting_columns,
)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def render_chat(history):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in history)


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_prefix_deduplication_matches_brute_force(spark, part_turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    histories = [tuple(rng.choices(choices, k=rng.randint(1, 6))) for _ in range(300)]
    rows = [
        (conv_id, position * (1 + conv_id % 3) + conv_id % 2, *turn)
        for conv_id, history in enumerate(histories)
        for position, turn in enumerate(history)
    ]
    expected = {
        histories.index(history): (
            len(history),
            histories.count(history),
            render_chat(history),
        )
        for history in histories
        if not any(
            other != history and other[: len(history)] == history for other in histories
        )
    }
    actual = {}
    for row in sorted(
        format_conversations(turns(spark, rows), part_turns=part_turns).collect()
    ):
        previous_text = actual.get(row.conv_id, [""])[-1]
        actual[row.conv_id] = (row.n_turns, row.n_copies, previous_text + row.text)
    assert actual == expected


def test_trained_spans_cover_only_the_trained_role(spark):
    rows = [
        (1, 0, "human", "é😀?"),
        (1, 1, "bot", "Yes."),
        (1, 2, "human", ""),
        (1, 3, "bot", "No"),
    ]
    result = format_conversations(
        turns(spark, rows), ChatTemplate("[", "] ", "\n", "bot")
    )
    assert not uses_python_udf(result)
    (row,) = result.collect()
    assert row.text == "[human] é😀?\n[bot] Yes.\n[human] \n[bot] No\n"
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Yes.\n",
        "No\n",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (2, 5, "unknown", ""),
        (None, 0, "user", "lost"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, -1, "user", long_text),
        (6, 0, "user", "x"),
        (6, 0, "user", "y"),
        (7, 0, "user", "y"),
        (7, 0, "user", "x"),
    ]
    result = format_conversations(with_conflicting_columns(turns(spark, rows)))
    *unique_rows, merged_row = to_sorted_tuples(
        result.select("conv_id", "n_copies", "text")
    )
    assert unique_rows == [
        (1, 1, render_chat([("unknown", ""), ("user", "hi")])),
        (3, 1, render_chat([("ab", "c")])),
        (4, 1, render_chat([("a", "bc")])),
        (5, 1, render_chat([("user", long_text)])),
    ]
    assert merged_row[:2] == (6, 2)


def test_handles_empty_input(spark):
    assert format_conversations(turns(spark, [])).collect() == []
