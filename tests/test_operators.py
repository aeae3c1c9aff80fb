"""Tests that compare operators with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from editstream.operators import merges, skew
from editstream.operators.graphs import connected_components, page_rank
from editstream.operators.quantiles import exact_percentiles
from editstream.operators.rollups import minute_stats
from editstream.operators.sequences import KeyedSequences
from editstream.operators.spikes import detect_running_spikes
from editstream.plans import editors, spikes, topic
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_sql,
    collect_dicts,
    edit,
    make_edits_df,
    get_reference_sql,
    values,
)


@pytest.fixture
def pieces_of(monkeypatch):
    """Return a setter for the hot-key row threshold, so small inputs trigger skew handling."""
    return lambda threshold: monkeypatch.setattr(
        skew, "fair_share", lambda *_: threshold
    )


def test_merge_conflict_resolution(spark):
    target_df = spark.sql("VALUES ('a', 1, 9), ('b', 2, 9) AS t(key, count, seen)")
    delta_df = spark.sql(
        "VALUES ('a', 10, 1), ('', 40, 1), ('', 50, 2) AS t(key, count, seen)"
    )

    def collect_counts(df):
        return dict(values(df, "key", "count"))

    upserted_df = merges.upsert_add(
        target_df, delta_df.filter("seen = 1"), ["key"], ["count"]
    )
    assert collect_counts(upserted_df) == {"a": 11, "": 40}
    assert collect_counts(
        merges.insert_ignore(target_df, delta_df, ["key"], ["seen"])
    ) == {"": 40}
    assert merges.insert_ignore(delta_df, delta_df, ["key"], ["seen"]).isEmpty()


def test_anti_join_on_existing_keys_is_null_safe(spark):
    incoming_df = spark.sql("VALUES ('a'), (''), (NULL) AS t(key)")
    existing_df = spark.sql("VALUES ('a'), ('z'), (NULL) AS t(key)")
    assert values(merges.unseen(incoming_df, existing_df, ["key"]), "key") == [("",)]


def test_minute_stats(spark):
    rows = [
        edit(30, arrived=100, language="first", user_name="ann"),
        edit(0, user_name="ann", is_bot=None),
        edit(59.999999, user_name="", is_bot=True),
        edit(1, user_name=None),
        edit(60),
    ]
    stats_df = minute_stats(make_edits_df(spark, rows)).orderBy("window_start")
    assert values(stats_df, *stats_df.columns) == [
        (at(0), 4, 1, 2, 0, 2, "first"),
        (at(60), 1, 0, 1, 0, 1, "en"),
    ]


def test_running_spikes_alert_once_per_batch_and_reset_each_minute(spark):
    batch_sizes = {0: 3, 10: 4, 20: 2, 60: 4, 120: 4}
    rows = [edit(time) for time, size in batch_sizes.items() for _ in range(size)]
    alerts_df = detect_running_spikes(make_edits_df(spark, rows)).orderBy("detected_at")
    assert values(alerts_df, "detected_at", "edits_in_window") == [
        (at(20), 5),
        (at(30), 8),
    ]


@pytest.mark.parametrize("piece_rows", [1, 40, 10_000])
def test_sequences_are_independent_of_key_partitioning(spark, pieces_of, piece_rows):
    pieces_of(piece_rows)
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "", f"k{n % 50}"]),
            rng.randrange(3),
            n,
            rng.randrange(-5, 9),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "key STRING, time INT, id INT, amount INT")
    sequences = KeyedSequences.balanced(df, ["key"], ["time", "id"])
    result_df = (
        sequences.with_previous("amount").with_running_total("total", "amount").rows
    )
    rows_by_key, expected = defaultdict(list), {}
    for key, time, row_id, amount in sorted(rows):
        rows_by_key[key].append({"time": time, "id": row_id, "amount": amount})
    for key_rows in rows_by_key.values():
        totals = accumulate(row["amount"] for row in key_rows)
        expected |= {
            r["id"]: pair for r, pair in zip(key_rows, zip([None, *key_rows], totals))
        }
    actual = collect_dicts(result_df)
    assert len(actual) == len(rows)
    assert {row["id"]: (row["previous"], row["total"]) for row in actual} == expected


def test_hot_key_is_split_when_timestamps_are_identical(spark, pieces_of):
    pieces_of(500)
    skewed_df = spark.range(30_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key"),
        lit(0).alias("time"),
        "id",
    )
    split_df = KeyedSequences.balanced(skewed_df, ["key"], ["time", "id"]).pieces
    assert (
        split_df.groupBy("key", "_piece").count().agg(F.max("count")).first()[0] < 1500
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_applies_salt_and_matches_unsalted_join(
    spark, pieces_of, capsys, how
):
    pieces_of(20)
    id_col = col("id")
    left_df = spark.range(900).select(
        when(id_col % 3 == 0, 0).when(id_col % 7 > 0, id_col).alias("key"), id_col
    )
    right_df = spark.range(600).select(
        (id_col % 300).alias("key"), id_col.alias("other")
    )
    joined_df = skew.salted_join(left_df, right_df, ["key"], how, salt="id")
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    joined_df.explain()
    assert "_lane" in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        editors.edit_wars,
        editors.editor_sessions,
        editors.new_page_followup,
        spikes.running_article_count,
        spikes.spike_episodes,
        spikes.spike_story_clusters,
        topic.stream_new_page_responses,
    ],
)
def test_queries_match_reference_sql_when_hot_keys_are_split(
    spark, awkward_dir, pieces_of, query
):
    pieces_of(1)
    assert_same_rows(
        query(spark, awkward_dir), run_duckdb_sql(awkward_dir, get_reference_sql(query))
    )


def test_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 100, 101, 333)
    }
    df = spark.createDataFrame(
        [(size, value) for size, group in groups.items() for value in group],
        "key INT, value LONG",
    )
    result_df = exact_percentiles(
        df, ["key"], "value", {"p50": 50, "p99": 99}, band_bits=3
    )
    assert sorted(values(result_df, "key", "p50", "p99")) == [
        (size, *np.percentile(group, [50, 99], method="inverted_cdf"))
        for size, group in groups.items()
    ]


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = chain + star + [(2000, 2001), (2001, 2000), (2001, 2001)]
    components_df = connected_components(
        spark.createDataFrame(edges, "source INT, target INT")
    )
    members = defaultdict(list)
    for node, component in sorted(values(components_df, "node", "component")):
        members[component].append(node)
    assert list(members.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def exact_scores(weights):
    """Solve the PageRank linear system directly, given a {(source, target): weight} dict."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15))))


def test_page_rank_handles_salted_hub_rank_sink_and_dangling_nodes(spark):
    weights = {(0, n): n % 3 + 1 for n in range(1, 60)} | {
        (n, 0): 1 for n in range(1, 200, 2)
    }
    weights |= {(0, 500): 40, (500, 501): 1, (501, 500): 1}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source INT, target INT, weight INT",
    )
    scores = dict(values(page_rank(edges_df, lane_edges=10), "node", "score"))
    assert scores == pytest.approx(exact_scores(weights), rel=0.01)


def test_attention_rank(spark, awkward_dir, pieces_of):
    pieces_of(10)
    statement = (
        "FROM edits WHERE user_name <> '' AND NOT is_bot ORDER BY event_time, edit_id"
    )
    last_edit_by_user = {}
    transitions = defaultdict(int)
    for row in run_duckdb_sql(awkward_dir, statement).to_pylist():
        current_article = row["title"], row["wiki"]
        prev_article, prev_time = last_edit_by_user.get(
            row["user_name"], (current_article, None)
        )
        if (
            prev_article != current_article
            and (row["event_time"] - prev_time).total_seconds() <= 1800
        ):
            transitions[prev_article, current_article] += 1
        last_edit_by_user[row["user_name"]] = current_article, row["event_time"]
    rows = collect_dicts(editors.article_attention_rank(spark, awkward_dir))
    rows_by_article = {(row["title"], row["wiki"]): row for row in rows}
    scores = {article: row["score"] for article, row in rows_by_article.items()}
    assert scores == pytest.approx(exact_scores(transitions), rel=0.01)
    for article, row in rows_by_article.items():
        assert row["moves_out"] == sum(
            n for (source, _), n in transitions.items() if source == article
        )
        assert row["moves_in"] == sum(
            n for (_, target), n in transitions.items() if target == article
        )
