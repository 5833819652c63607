"""Generalized linear models that fit a correction to a baseline estimate."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 50.0
# Spark does not penalise the intercept, so add a pseudo-observation with this (label, weight) and all else 0.
_INTERCEPT_PRIOR = {
    "binomial": (0.5, 4 * _RIDGE_PENALTY),
    "gaussian": (0.0, _RIDGE_PENALTY),
    "poisson": (1.0, _RIDGE_PENALTY),
}


def fit_correction(
    examples: DataFrame,
    family: str,
    label: Column,
    offset: Column,
    features: Sequence[Column],
    weight: Column | None = None,
) -> Column:
    """Fit ``offset + intercept + coefficients * features`` and return it as an expression on the link scale.

    The ridge penalty does not grow with the sample size, so fits on small datasets stay close to the offset.
    If there are no labels, or all labels are equal, log a warning and return the offset unchanged.
    """
    training = examples.select(
        label.cast("double").alias("label"),
        offset.alias("offset"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
        array_to_vector(F.array(*features)).alias("features"),
    ).persist()
    try:
        labels_vary, total_weight = training.agg(
            F.min("label") < F.max("label"), F.sum("weight")
        ).first()
        if not labels_vary:
            log.warning(
                "no %s correction is fitted, since there are no two different labels",
                family,
            )
            return offset
        neutral_label, prior_weight = map(F.lit, _INTERCEPT_PRIOR[family])
        zero_features = array_to_vector(F.array_repeat(F.lit(0.0), len(features)))
        prior = examples.sparkSession.range(0, 1, 1, 1).select(
            neutral_label, F.lit(0.0), prior_weight, zero_features
        )
        estimator = GeneralizedLinearRegression(
            family=family,
            offsetCol="offset",
            weightCol="weight",
            regParam=_RIDGE_PENALTY / total_weight,
            tol=1e-4,
        )
        model = estimator.fit(training.union(prior))
    finally:
        training.unpersist()
    terms = [
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features)
    ]
    return sum(terms, offset + model.intercept)
