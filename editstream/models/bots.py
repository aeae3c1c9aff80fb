"""Behaviour-based classification of automated edits, used to detect unflagged bots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    log,
    log1p,
)

from editstream.functions.fields import (
    edit_size,
    normalize_editor_name,
    coalesce_empty,
    coalesce_zero,
)
from editstream.functions.times import to_utc_date, truncate_to_hour
from editstream.models.training import fit_logistic_regression, get_last_day_start
from editstream.operators.skew import salted_join
from editstream.schema.tables import ARTICLE
from editstream.session import materialize


def _build_edit_features() -> dict[str, Column]:
    """Return the per-edit feature expressions, keyed by name."""
    comment = coalesce_empty("comment")
    return {
        "size": log1p(coalesce_zero(edit_size())),
        "removes": coalesce_zero("delta_bytes") < 0,
        "creates": col("is_new_page"),
        "comment_length": log1p(length(comment)),
        "no_comment": comment == "",
        "names_section": comment.startswith("/*"),
        "has_link": comment.contains("[["),
    }


def compute_editor_features(edits: DataFrame) -> DataFrame:
    """Compute each editor's cumulative features as of end of day, with one row per active hour.

    Including the hour in the join key spreads a high-volume bot's edits across tasks, reducing
    skew. No feature is derived from the bot flag or the text of the user name.
    """
    edit_features = _build_edit_features()
    hourly = (
        edits.filter(normalize_editor_name().isNotNull())
        .groupBy("user_name", truncate_to_hour("event_time").alias("hour"))
        .agg(
            count("*").alias("edits"),
            count_distinct(*ARTICLE).alias("articles"),
            *(
                F.sum(feature.cast("double")).alias(name)
                for name, feature in edit_features.items()
            ),
        )
    )
    editor_window = Window.partitionBy("user_name").orderBy(to_utc_date("hour"))
    cumulative_edits = F.sum("edits").over(editor_window)
    cumulative_hours = count("*").over(editor_window)
    return hourly.select(
        "user_name",
        "hour",
        log(cumulative_edits / cumulative_hours).alias("pace"),
        log1p(cumulative_hours).alias("active_hours"),
        (1 - F.sum("articles").over(editor_window) / cumulative_edits).alias("returns"),
        *(
            (F.sum(name).over(editor_window) / cumulative_edits).alias(f"usual_{name}")
            for name in edit_features
        ),
    )


def predict_bot_edits(
    edits: DataFrame, test_start: datetime | None = None
) -> DataFrame:
    """Train an `is_bot` classifier on edits before `test_start` and score the remaining edits."""
    is_train = col("event_time") < (test_start or get_last_day_start(edits))
    edits_with_hour = edits.withColumn("hour", truncate_to_hour("event_time"))
    editor_features = materialize(compute_editor_features(edits))
    enriched = salted_join(
        edits_with_hour.fillna({"user_name": ""}),
        editor_features,
        ["user_name", "hour"],
        "left",
    )
    edit_features = _build_edit_features()
    features = {
        **edit_features,
        # An edit without an editor has no history, so fall back to its own feature values.
        **{
            f"usual_{name}": coalesce(f"usual_{name}", feature.cast("double"))
            for name, feature in edit_features.items()
        },
        **{name: coalesce_zero(name) for name in ("pace", "active_hours", "returns")},
        "no_editor": normalize_editor_name().isNull(),
    }
    score = fit_logistic_regression(enriched.filter(is_train), features, "is_bot")
    return enriched.filter(~is_train).select(
        "edit_id", "is_bot", score.alias("bot_score")
    )
