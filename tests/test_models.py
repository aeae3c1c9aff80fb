"""Tests for model accuracy on a holdout day and for data leakage from that day."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from editstream.models import bots, editor_kinds, forecast, spike_warning, unusual
from editstream.models.training import get_last_day_start
from editstream.operators.recency import latest
from editstream.schema.tables import ARTICLE
from editstream.sources.datasets import read_edits
from tests.support import at, collect_dicts, edit, make_edits_df, values


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_edits(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def awkward_edits(spark, awkward_dir):
    return read_edits(spark, awkward_dir)


def area_under_curve(df, label_col, score_col):
    pdf = df.select(label_col, score_col).toArrow().to_pandas()
    assert pdf[score_col].between(0, 1).all()
    positives = pdf[label_col].sum()
    negatives = (~pdf[label_col]).sum()
    rank_sum = pdf[score_col].rank()[pdf[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def collect_by_key(df, value_col, *key_cols):
    return {row[:-1]: row[-1] for row in values(df, *key_cols, value_col)}


def test_bot_scores_meet_auc_threshold_on_holdout(history):
    scored_df = bots.predict_bot_edits(history)
    assert (
        scored_df.count()
        == history.where(col("event_time") >= get_last_day_start(history)).count()
    )
    assert area_under_curve(scored_df, "is_bot", "bot_score") > 0.9


def test_bot_scores_ignore_holdout_labels_and_user_name_text(awkward_edits):
    perturbed_df = awkward_edits.withColumns(
        {
            "is_bot": col("is_bot") != (col("event_time") >= at(0)),
            "user_name": F.hex("user_name"),
        }
    )
    scores, perturbed_scores = (
        collect_by_key(bots.predict_bot_edits(df), "bot_score", "edit_id")
        for df in (awkward_edits, perturbed_df)
    )
    assert perturbed_scores == pytest.approx(scores, abs=1e-6)


def test_single_class_training_data_falls_back_to_base_rate(spark):
    edits_df = make_edits_df(
        spark, [edit(-100), edit(100, is_bot=True, comment=None, user_name=None)]
    )
    assert values(bots.predict_bot_edits(edits_df), "edit_id", "bot_score") == [
        (1, 0.0)
    ]


def test_spike_risk_meets_auc_threshold_on_holdout(history):
    assert (
        area_under_curve(spike_warning.predict_spike_risk(history), "spiked", "risk")
        > 0.85
    )


def test_spike_label_looks_ahead_five_minutes(spark):
    rows = [edit(0), edit(60), *[edit(360)] * 5, *[edit(420)] * 4]
    scored_df = spike_warning.predict_spike_risk(make_edits_df(spark, rows))
    assert sorted(values(scored_df, "window_start", "spiked")) == [
        (at(0), False),
        (at(60), True),
        (at(420), False),
    ]


def test_spike_risk_does_not_leak_future_edits(awkward_edits):
    full, truncated = (
        collect_by_key(
            spike_warning.predict_spike_risk(df, at(0)),
            "risk",
            *ARTICLE,
            "window_start",
        )
        for df in (awkward_edits, awkward_edits.where(col("event_time") < at(1800)))
    )
    assert len(set(truncated.values())) > 1
    assert truncated == pytest.approx({key: full[key] for key in truncated}, abs=1e-6)


def test_forecasts_beat_previous_day_mean_baseline(history):
    test_start = get_last_day_start(history)
    train_df = history.where(col("event_time") < test_start)
    mean_expr = count_if(col("event_time") >= test_start - timedelta(days=1)) / 288
    baselines = dict(
        values(train_df.groupBy("wiki").agg(mean_expr.alias("mean")), "wiki", "mean")
    )
    rows = collect_dicts(forecast.forecast_edit_velocity(history))
    assert len(rows) == len(baselines) * (
        (latest(history) - test_start) // timedelta(minutes=5)
    )
    assert min(row["forecast"] for row in rows) >= 0
    abs_error = sum(abs(row["actual"] - row["forecast"]) for row in rows)
    assert abs_error < 0.9 * sum(
        abs(row["actual"] - baselines[row["wiki"]]) for row in rows
    )


def test_forecasts_do_not_leak_current_or_future_windows(awkward_edits):
    full, truncated = (
        collect_by_key(
            forecast.forecast_edit_velocity(df, at(2100)),
            "forecast",
            "wiki",
            "window_start",
        )
        for df in (awkward_edits, awkward_edits.where(col("event_time") < at(1800)))
    )
    assert max(window for _, window in full) == at(1800)
    assert truncated == pytest.approx(full, abs=1e-6)


def test_forecasts_cover_all_closed_windows_for_known_wikis(spark):
    rows = [edit(-1), edit(0), edit(299), edit(600), edit(900), edit(1, wiki="newwiki")]
    forecast_df = forecast.forecast_edit_velocity(make_edits_df(spark, rows))
    assert sorted(values(forecast_df, "wiki", "window_start", "actual")) == [
        ("enwiki", at(0), 2),
        ("enwiki", at(300), 0),
        ("enwiki", at(600), 1),
    ]


def test_forecast_lookback_is_bounded_with_outlier_timestamp(spark, monkeypatch):
    def materialize_and_count(df, materialize=forecast.materialize):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    row_counts = []
    epoch_edit = edit(-at(0).timestamp(), arrived=0)
    monkeypatch.setattr(forecast, "materialize", materialize_and_count)
    forecast_df = forecast.forecast_edit_velocity(
        make_edits_df(spark, [epoch_edit, edit(-1), edit(600)])
    )
    assert forecast_df.count() == 2
    assert max(row_counts) == 3 * 288 + 2


def test_forecast_trains_on_short_history(spark):
    doubling_edits = [
        edit(300 * step) for step in range(-7, 2) for _ in range(2 ** (step + 7))
    ]
    (window,) = collect_dicts(
        forecast.forecast_edit_velocity(make_edits_df(spark, doubling_edits))
    )
    assert window["forecast"] == pytest.approx(window["actual"], rel=0.1)


def test_editor_clusters_have_low_within_cluster_variance(history):
    pdf = editor_kinds.cluster_editors(history).toArrow().to_pandas()
    points = pdf[list(editor_kinds.FEATURES)].to_numpy()
    labels = pdf["cluster_id"].to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_editors_with_identical_features_share_a_cluster(spark):
    overrides = [
        {"is_bot": True},
        {"delta_bytes": -1},
        {"delta_bytes": None},
        {"wiki": "de"},
        {},
    ] * 2
    rows = [
        edit(user_name=name, **fields)
        for name in ("ann", "bob", "", None)
        for fields in overrides
    ]
    clusters_df = editor_kinds.cluster_editors(
        make_edits_df(spark, rows + [edit(user_name="rare")] * 4)
    )
    ann, bob = values(clusters_df, *editor_kinds.FEATURES, "cluster_id")
    assert ann == bob
    assert ann[:5] == (1.0, 0.2, 0.2, 0.0, 0.2)


def test_anomaly_detection_uses_per_wiki_baseline(spark):
    def make_multi_user_edits(seconds, **fields):
        return [edit(seconds, user_name=f"user {n}", **fields) for n in range(8)]

    rows = []
    for i in range(1, 2000):
        rows += [edit(-40 * i, wiki="calm", title=f"page {i}", delta_bytes=i % 50)]
        rows += make_multi_user_edits(
            -40 * i, wiki="busy", title=f"page {i}", delta_bytes=i % 50
        )
    for wiki in ("calm", "busy"):
        rows += make_multi_user_edits(0, wiki=wiki, title="crowd", delta_bytes=20)
    rows += [edit(wiki="calm", title="plain", delta_bytes=20)]
    rows += [edit(wiki="calm", title="blanked", delta_bytes=-900_000)]
    scored_df = unusual.detect_anomalous_activity(make_edits_df(spark, rows))
    assert collect_by_key(scored_df, "is_unusual", "wiki", "title") == {
        ("calm", "crowd"): True,
        ("busy", "crowd"): False,
        ("calm", "plain"): False,
        ("calm", "blanked"): True,
    }
    assert collect_by_key(scored_df, "main_cause", "title")[("blanked",)] == "size"


def test_holdout_anomaly_rate_is_low_and_bursts_are_flagged(history):
    pdf = unusual.detect_anomalous_activity(history).toArrow().to_pandas()
    assert 0.001 < pdf["is_unusual"].mean() < 0.02
    assert pdf["is_unusual"][pdf["edits"] >= 25].mean() > 0.9
