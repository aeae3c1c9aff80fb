"""Queries that return estimates from sketches and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editstream.models import bots, editor_kinds, forecast, spike_warning, unusual
from editstream.reports import sketches
from editstream.sources.datasets import read_edits
from editstream.store.store import Store


def approx_unique_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per wiki and hour; estimate hourly, daily and all-time distinct editors."""
    store = Store.temporary(spark, sketches.EDITOR_SKETCHES)
    edits = read_edits(spark, data_dir)
    store.run("sketch", lambda load: sketches.add_editor_sketches(load, edits))
    return sketches.unique_editors(store.read(sketches.EDITOR_SKETCHES))


def approx_rolling_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct editors and articles over a trailing 30-minute window at each minute."""
    return sketches.approx_rolling_editors(read_edits(spark, data_dir))


def approx_heavy_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wiki's most-edited articles (heavy hitters) in bounded memory."""
    return sketches.approx_heavy_articles(read_edits(spark, data_dir))


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edit size quantiles for bots and humans in each language."""
    return sketches.approx_edit_size_quantiles(read_edits(spark, data_dir))


def approx_wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of editors shared by each pair of wikis."""
    return sketches.approx_wiki_editor_overlap(read_edits(spark, data_dir))


def learn_bot_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last day's edits by bot likelihood, to find unflagged bots."""
    return bots.predict_bot_edits(read_edits(spark, data_dir))


def learn_spike_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of an imminent spike for each non-spike article-minute of the last day."""
    return spike_warning.predict_spike_risk(read_edits(spark, data_dir))


def forecast_edit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each wiki's edit count one step ahead, per five-minute window of the last day."""
    return forecast.forecast_edit_velocity(read_edits(spark, data_dir))


def cluster_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors into five clusters by behaviour."""
    return editor_kinds.cluster_editors(read_edits(spark, data_dir))


def learn_unusual_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's article windows, flagging anomalies against each wiki's baseline."""
    return unusual.detect_anomalous_activity(read_edits(spark, data_dir))
