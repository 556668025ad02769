"""Generalized linear models, fitted with MLlib and scored with native column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from growthlens.functions.numbers import total
from growthlens.plans.lineage import Scratch

Family = Literal["binomial", "poisson"]

# Floating-point summation order across tasks affects the least significant bits of the
# coefficients. Rounding them makes scores independent of how the input is partitioned.
_COEFFICIENT_PLACES = 6


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per named feature expression."""

    features: Mapping[str, Column]
    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor: log odds for a binomial model, log mean for Poisson."""
        terms = [self.features[name] * weight for name, weight in self.weights.items()]
        return sum(terms, lit(self.intercept))


def fit_glm(
    training_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: Family,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit a GLM in a few passes over the data. Features must be non-null.

    L2 regularization with the weight of one example keeps the coefficients finite when a feature
    is constant or perfectly separates the labels. If the label has no variance, return an
    intercept-only model that predicts its smoothed mean.
    """
    features = {name: value.cast("double") for name, value in features.items()}
    input_cols = [f"_{index}" for index in range(len(features))]
    columns = [*features.values(), label.cast("double"), lit(weight).cast("double")]
    with Scratch(training_df.sparkSession) as scratch:
        materialized_df, metrics = scratch.store_observing(
            training_df.select(*columns).toDF(*input_cols, "_label", "_weight"),
            size=total("_weight"),
            outcomes=total(col("_label") * col("_weight")),
            varies=F.min("_label") < F.max("_label"),
        )
        if not metrics["varies"]:
            smoothed_mean = (metrics["outcomes"] + 0.5) / (metrics["size"] + 1)
            intercept = math.log(
                smoothed_mean / (1 - smoothed_mean)
                if family == "binomial"
                else smoothed_mean
            )
            return LinearModel(features, round(intercept, _COEFFICIENT_PLACES), {})

        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(materialized_df)
        model = GeneralizedLinearRegression(
            family=family,
            labelCol="_label",
            weightCol="_weight",
            regParam=1 / metrics["size"],
        ).fit(assembled_df)
    coefficients = [
        round(float(value), _COEFFICIENT_PLACES) for value in model.coefficients
    ]
    intercept = round(model.intercept, _COEFFICIENT_PLACES)
    return LinearModel(features, intercept, dict(zip(features, coefficients)))
