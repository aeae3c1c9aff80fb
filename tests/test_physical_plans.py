"""Tests for physical plan properties that affect performance on a large cluster."""

import inspect

import pytest

from editstream.cli import get_named_queries
from editstream.plans import dashboard, editors, spikes, traffic
from editstream.session import materialize, create_work_dir

ITERATIVE_QUERIES = {"article_attention_rank", "spike_story_clusters"}
REPORTS = {
    name: query
    for name, query in get_named_queries().items()
    if inspect.getmodule(query) in (dashboard, editors, spikes, traffic)
    and name not in ITERATIVE_QUERIES
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(plan_of, name):
    plan = plan_of(REPORTS[name])
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
    assert "server_url" not in plan


@pytest.mark.parametrize(
    "query, column",
    [
        (dashboard.live_feed, "event_time"),
        (dashboard.edit_velocity, "event_time"),
        (dashboard.top_languages, "event_time"),
        (dashboard.top_articles, "batch_id"),
    ],
)
def test_lookback_filters_are_pushed_down(plan_of, query, column):
    assert f"GreaterThanOrEqual({column}," in plan_of(query)


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(dashboard.top_articles)
    assert "20, Partial" in plan_of(traffic.top_articles_per_window)


def test_intermediate_data_is_written_to_shared_checkpoint_dir(spark):
    work_dir = create_work_dir(spark, "test")
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert spark.conf.get("spark.checkpoint.dir", checkpoint_dir) in work_dir
    assert all(
        checkpoint_dir.split(":")[-1] in file
        for file in materialize(spark.range(3)).inputFiles()
    )
