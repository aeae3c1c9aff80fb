"""Anomaly detection for article activity, with a learned threshold per wiki.

Each sample is a five-minute window of one article, with edit rate, editor count and edit size as
features. Each wiki is modelled as a multivariate normal distribution, and samples are scored by
squared Mahalanobis distance. The alert threshold is a high percentile of the wiki's own scores.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from editstream.functions.fields import edit_size, coalesce_zero
from editstream.functions.times import FIVE_MINUTES, time_bucket_start
from editstream.models.training import get_last_day_start
from editstream.schema.tables import ARTICLE
from editstream.session import broadcast_if_small, materialize

# Weight, in samples, of the global prior in each wiki's model.
PRIOR_SAMPLE_SIZE = 200
# Added to every variance so that a constant feature cannot produce an infinite score.
VARIANCE_FLOOR = 0.02

_COVARIANCE_INDEX_PAIRS = list(combinations_with_replacement(range(3), 2))


def _build_activity_features() -> dict[str, Column]:
    return {
        "pace": log("edits"),
        "editors": log1p("editors"),
        "size": log1p("mean_bytes"),
    }


def _fit_wiki_models(samples: DataFrame, is_train: Column) -> DataFrame:
    """Estimate per-wiki means `m<i>` and covariances `c<i><j>`, shrunk towards the global prior."""
    x = list(_build_activity_features().values())
    terms = {f"m{i}": x[i] for i in range(3)} | {
        f"c{i}{j}": x[i] * x[j] for i, j in _COVARIANCE_INDEX_PAIRS
    }
    means = (coalesce_zero(avg(term)) for term in terms.values())
    global_moments = samples.filter(is_train).agg(*means).first()
    total_weight = count_if(is_train) + PRIOR_SAMPLE_SIZE
    moments = samples.groupBy("wiki").agg(
        *(
            (
                (coalesce_zero(F.sum(when(is_train, term))) + PRIOR_SAMPLE_SIZE * prior)
                / total_weight
            ).alias(name)
            for (name, term), prior in zip(terms.items(), global_moments)
        )
    )
    return moments.withColumns(
        {
            f"c{i}{j}": expr(f"c{i}{j} - m{i} * m{j}")
            + (VARIANCE_FLOOR if i == j else 0)
            for i, j in _COVARIANCE_INDEX_PAIRS
        }
    )


def _with_anomaly_scores(samples: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance as `score` and its top contributor as `main_cause`.

    Each feature contributes its squared standardised residual, given the preceding features.
    """
    rate_residual, editors_residual, size_residual = (
        x - col(f"m{i}") for i, x in enumerate(_build_activity_features().values())
    )
    editors_variance = expr("c11 - c01 * c01 / c00")
    partial_cov = expr("c12 - c01 * c02 / c00")
    size_variance = (
        expr("c22 - c02 * c02 / c00") - partial_cov * partial_cov / editors_variance
    )
    editors_residual -= rate_residual * expr("c01 / c00")
    size_residual -= (
        rate_residual * expr("c02 / c00")
        + editors_residual * partial_cov / editors_variance
    )
    contributions = array(
        rate_residual**2 / col("c00"),
        editors_residual**2 / editors_variance,
        size_residual**2 / size_variance,
    )
    top_feature_index = array_position("parts", array_max("parts")).cast("int")
    return samples.withColumn("parts", contributions).withColumns(
        {
            "score": expr("parts[0] + parts[1] + parts[2]"),
            "main_cause": element_at(
                lit(list(_build_activity_features())), top_feature_index
            ),
        }
    )


def detect_anomalous_activity(
    edits: DataFrame,
    test_start: datetime | None = None,
    window_duration: timedelta = FIVE_MINUTES,
    false_positive_rate: float = 0.005,
) -> DataFrame:
    """Score each article window from `test_start` onwards against its wiki's earlier activity.

    About `false_positive_rate` of normal windows are flagged. `main_cause` is the feature that
    contributes most to the score.
    """
    is_train = col("window_start") < (test_start or get_last_day_start(edits))
    samples = materialize(
        edits.groupBy(
            *ARTICLE,
            time_bucket_start("event_time", window_duration).alias("window_start"),
        ).agg(
            count("*").alias("edits"),
            count_distinct("user_name").alias("editors"),
            avg(coalesce_zero(edit_size())).alias("mean_bytes"),
        )
    )
    scored = _with_anomaly_scores(
        samples.join(broadcast_if_small(_fit_wiki_models(samples, is_train)), "wiki")
    )
    score_percentile = percentile_approx(
        when(is_train, col("score")), 1 - false_positive_rate
    )
    global_threshold = scored.agg(score_percentile).first()[0]
    wiki_weight = count_if(is_train) / (count_if(is_train) + PRIOR_SAMPLE_SIZE)
    threshold = wiki_weight * coalesce_zero(score_percentile) + (1 - wiki_weight) * lit(
        global_threshold
    ).cast("double")
    wiki_thresholds = scored.groupBy("wiki").agg(threshold.alias("alarm_level"))
    return (
        scored.filter(~is_train)
        .join(broadcast_if_small(wiki_thresholds), "wiki")
        .select(
            *samples.columns,
            "score",
            "alarm_level",
            (col("score") > col("alarm_level")).eqNullSafe(True).alias("is_unusual"),
            "main_cause",
        )
    )
