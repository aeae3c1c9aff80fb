"""Prediction of edit spikes from an article's activity history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, log, log1p

from editstream.functions.fields import coalesce_empty, coalesce_zero
from editstream.functions.times import (
    MINUTE,
    truncate_to_hour,
    to_micros,
    micros_between,
    truncate_to_minute,
    time_bucket_index,
)
from editstream.models.training import fit_logistic_regression, get_last_day_start
from editstream.operators.skew import salted_join
from editstream.operators.spikes import MINUTE_MIN_EDITS
from editstream.schema.tables import ARTICLE
from editstream.session import materialize

WARNING_HORIZON_MINUTES = 5
LOOKBACK_MINUTES = (1, 5, 60, 1440)


def with_prior_edit_count(edits: DataFrame) -> DataFrame:
    """Add the user's edit count before each edit's hour, since news events attract new editors."""
    edits_with_hour = edits.withColumns(
        {"user": coalesce_empty("user_name"), "hour": truncate_to_hour("event_time")}
    )
    cumulative_edits = F.sum("count").over(Window.partitionBy("user").orderBy("hour"))
    prior_counts = (
        edits_with_hour.groupBy("user", "hour")
        .count()
        .select("user", "hour", (cumulative_edits - col("count")).alias("experience"))
    )
    return salted_join(edits_with_hour, prior_counts, ["user", "hour"])


def build_spike_examples(
    edits: DataFrame, min_edits: int = MINUTE_MIN_EDITS
) -> DataFrame:
    """Build lookback features and a future-spike label for article-minutes below `min_edits`."""
    edits = with_prior_edit_count(edits)
    minute_stats = edits.groupBy(
        *ARTICLE, truncate_to_minute("event_time").alias("window_start")
    ).agg(
        count("*").alias("edits"),
        count_distinct("user_name").alias("editors"),
        count_if("is_bot").alias("bot_edits"),
        count_if("is_new_page").alias("new_pages"),
        F.max("event_time").alias("last_edit"),
        avg(log1p("experience")).alias("experience"),
    )
    article_window = Window.partitionBy(*ARTICLE).orderBy(
        time_bucket_index("window_start", MINUTE)
    )

    def count_edits_until(minutes_ago: int) -> Column:
        history_window = article_window.rangeBetween(
            Window.unboundedPreceding, -minutes_ago
        )
        return coalesce_zero(F.sum("edits").over(history_window))

    future_peak = F.max("edits").over(
        article_window.rangeBetween(1, WARNING_HORIZON_MINUTES)
    )
    return minute_stats.select(
        "*",
        *(
            (count_edits_until(1) - count_edits_until(n + 1)).alias(f"before_{n}")
            for n in LOOKBACK_MINUTES
        ),
        (coalesce_zero(future_peak) >= min_edits).alias("spiked"),
    ).filter(col("edits") < min_edits)


def predict_spike_risk(
    edits: DataFrame, test_start: datetime | None = None
) -> DataFrame:
    """Predict the risk of a spike within five minutes for each example from `test_start` onward.

    To avoid label leakage, training uses only examples whose label was final before `test_start`.
    """
    test_start = test_start or get_last_day_start(edits)
    examples = materialize(build_spike_examples(edits))
    features = {
        "edits": log("edits"),
        "editors": log1p("editors"),
        "bot_share": col("bot_edits") / col("edits"),
        "experience": col("experience"),
        "is_new": col("new_pages") > 0,
        "still_going": micros_between("window_start", "last_edit") / to_micros(MINUTE),
        **{f"before_{n}": log1p(f"before_{n}") for n in LOOKBACK_MINUTES},
    }
    is_train = (
        col("window_start") <= test_start - (WARNING_HORIZON_MINUTES + 1) * MINUTE
    )
    risk = fit_logistic_regression(examples.filter(is_train), features, "spiked")
    return examples.filter(col("window_start") >= test_start).select(
        *ARTICLE, "window_start", "spiked", risk.alias("risk")
    )
