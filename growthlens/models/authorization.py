"""Predict a payment's authorization probability from features available at creation time.

A logistic regression models the amount. Payment method and merchant may be too high-cardinality to
use as features, so each gets a log-odds offset estimated from its historical residuals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    greatest,
    lit,
    log1p,
    when,
    xxhash64,
    zeroifnull,
)

from growthlens.models.glm import LinearModel, fit_glm, logistic
from growthlens.operators.quality import non_null
from growthlens.plans.lineage import Scratch, materialize
from growthlens.plans.skew import hot_keys, salted_join

# Fisher information at which an offset is shrunk by half; about 35 payments at an 80% rate.
_PRIOR_PRECISION = 5.0

# Newton iterations for the method offsets, which can be too large to converge in a single step.
_NEWTON_STEPS = 3


def _build_features() -> dict[str, Column]:
    return {
        "amount": log1p(greatest(col("base_amount").cast("double"), lit(0.0))),
        "amount_unknown": col("base_amount").isNull(),
    }


def _gradient_hessian_aggs(log_odds: Column) -> list[Column]:
    """Aggregate the log-likelihood gradient (``surplus``) and negative Hessian (``evidence``)."""
    probability = logistic(log_odds)
    terms = {
        "surplus": col("is_authorized").cast("int") - probability,
        "evidence": probability * (1 - probability),
    }
    # Sum as decimals so that the result doesn't depend on row order.
    return [
        F.sum(v.cast("decimal(14,12)")).cast("double").alias(name)
        for name, v in terms.items()
    ]


def _with_method_offsets(
    examples: DataFrame,
    is_training: Column,
    model: LinearModel,
    hot_methods: Sequence,
    scratch: Scratch,
) -> DataFrame:
    """Add ``method_offset``, fitted with Newton steps and shrunk towards 0 for rare methods."""
    offset = col("method_offset")
    step = (col("surplus") - _PRIOR_PRECISION * offset) / (
        col("evidence") + _PRIOR_PRECISION
    )
    result = examples.withColumn("method_offset", lit(0.0))
    for _ in range(_NEWTON_STEPS):
        method_stats = result.filter(is_training).groupBy("method", offset)
        method_stats = method_stats.agg(*_gradient_hessian_aggs(model.score() + offset))
        # Full steps overshoot far from the optimum; asinh damps only the large ones.
        offsets = method_stats.select(
            "method", (offset + asinh(step)).alias("method_offset")
        )
        result = salted_join(
            examples,
            scratch.store(offsets),
            "method",
            hot_methods,
            "transaction_id",
            "left",
        )
        result = result.fillna(0.0, "method_offset")
    return result


def _fit_merchant_offsets(
    history: DataFrame, merchants: DataFrame, log_odds: Column, scratch: Scratch
) -> DataFrame:
    """Estimate each merchant's ``offset``, shrunk towards its tier mean when history is sparse."""
    merchant_stats = scratch.store(
        non_null(history, "merchant_id")
        .groupBy("merchant_id")
        .agg(*_gradient_hessian_aggs(log_odds))
        .join(merchants.select("merchant_id", "tier"), "merchant_id", "full")
    )

    def estimate_offset(prior_mean: Column) -> Column:
        numerator = zeroifnull("surplus") + prior_mean * _PRIOR_PRECISION
        return numerator / (zeroifnull("evidence") + _PRIOR_PRECISION)

    tier_priors = (
        non_null(merchant_stats, "evidence")
        .groupBy("tier")
        .agg(
            avg(estimate_offset(lit(0.0)).cast("decimal(18,6)"))
            .cast("double")
            .alias("usual")
        )
    )
    return merchant_stats.join(scratch.store(tier_priors), "tier", "left").select(
        "merchant_id", estimate_offset(zeroifnull("usual")).alias("offset")
    )


def predict_authorization(
    payments: DataFrame, merchants: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``probability`` and ``is_authorized`` for payments created on or after the cutoff.

    ``payments`` has one row per transaction, with its ``base_amount`` and ``is_authorized``. The
    model is trained only on payments created before the cutoff.
    """
    columns = [
        "transaction_id",
        "merchant_id",
        "created_at",
        "base_amount",
        "is_authorized",
    ]
    # Hashing turns a null payment method into a regular join key.
    method = xxhash64("payment_method").alias("method")
    is_scored = col("created_at") >= cutoff
    with Scratch(payments.sparkSession) as scratch:
        examples, skewed_keys = scratch.store_observing(
            non_null(payments, "created_at").select(*columns, method),
            merchants=hot_keys(when(is_scored, col("merchant_id"))),
            methods=hot_keys("method"),
        )
        model = fit_glm(
            examples.filter(~is_scored),
            _build_features(),
            col("is_authorized"),
            "binomial",
        )
        examples = _with_method_offsets(
            examples, ~is_scored, model, skewed_keys["methods"], scratch
        )
        log_odds = model.score() + col("method_offset")

        offsets = _fit_merchant_offsets(
            examples.filter(~is_scored), merchants, log_odds, scratch
        )
        scored = examples.filter(is_scored)
        scored = salted_join(
            scored,
            offsets,
            "merchant_id",
            skewed_keys["merchants"],
            "transaction_id",
            "left",
        )
        probability = logistic(log_odds + zeroifnull("offset")).alias("probability")
        return materialize(
            scored.select("transaction_id", "is_authorized", probability)
        )
