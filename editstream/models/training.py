"""The split by time and the fitting steps that the models share.

Fitted linear models are handed back as column expressions, so scoring is plain generated code.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit

from editstream.functions.times import EPOCH
from editstream.operators.recency import latest
from editstream.session import cached

Features = Mapping[str, Column]


def get_last_day_start(edits: DataFrame) -> datetime:
    """Midnight of the last UTC date on which edits were stored. Models learn from before it."""
    return (latest(edits) or EPOCH).replace(hour=0, minute=0, second=0, microsecond=0)


def assemble_feature_vector(features: Features) -> Column:
    values = (value.cast("double") for value in features.values())
    return array_to_vector(array(*values)).alias("features")


def _weighted_sum(features: Features, weights: list[float], intercept: float) -> Column:
    terms = (
        value.cast("double") * weight
        for value, weight in zip(features.values(), weights)
    )
    return sum(terms, lit(intercept))


def fit_logistic_regression(
    examples: DataFrame, features: Features, label: str
) -> Column:
    """The probability of `label` by logistic regression; the base rate if only one class occurs."""
    labelled = examples.select(
        assemble_feature_vector(features), col(label).cast("double").alias("label")
    )
    with cached(labelled):
        rate = labelled.agg(avg("label")).first()[0]
        if rate in (None, 0, 1):
            return lit(0.5 if rate is None else rate)
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labelled)
    return 1 / (
        1 + exp(-_weighted_sum(features, model.coefficients.tolist(), model.intercept))
    )


def fit_ridge_regression(
    examples: DataFrame,
    features: Features,
    label: str,
    weight: Column,
    ridge: float = 1.0,
) -> Column:
    """The weighted least-squares blend of `features`, from one pass for the normal equations.

    `ridge` draws the blend towards the plain mean, which is thus the answer without examples.
    """
    values = [value.cast("double") for value in features.values()]
    products = (F.sum(weight * a * b) for a in values for b in (*values, col(label)))
    sums = np.array([total or 0.0 for total in examples.agg(*products).first()])
    moments = sums.reshape(len(values), -1)
    blend = np.linalg.solve(
        moments[:, :-1] + ridge * np.eye(len(values)),
        moments[:, -1] + ridge / len(values),
    )
    return _weighted_sum(features, blend.tolist(), 0.0)
