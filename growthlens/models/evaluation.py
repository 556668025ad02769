"""Evaluation metrics for model predictions. Each function returns a single row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, when

from growthlens.functions.numbers import safe_divide, total
from growthlens.plans.ordering import with_position
from growthlens.plans.windows import unpartitioned_window

_NUM_SCORE_BUCKETS = 10_000


def evaluate_classifier(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Compute ``examples``, ``mean_probability``, ``true_share``, ``brier_score`` and ``auc``.

    The ROC AUC is exact, with ties counted as half. Probabilities are ranked within narrow score
    buckets, so only the per-bucket totals are shuffled to a single partition.
    """
    probability = col(probability_col)
    label = col(label_col).cast("int")
    positives = col("positives")
    negatives = col("examples") - col("positives")
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("examples", "positives", "expected", "squared_error")
    ]
    bucket_window = Window.partitionBy("range").orderBy(probability)
    buckets = (
        predictions.groupBy(probability)
        .agg(
            count("*").alias("examples"),
            F.sum(label).cast("double").alias("positives"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label) ** 2).alias("squared_error"),
        )
        .withColumn("range", floor(probability * _NUM_SCORE_BUCKETS))
        .withColumn(
            "wins", positives * (F.sum(negatives).over(bucket_window) - negatives / 2)
        )
        .groupBy("range")
        .agg(*sum_aggs, F.sum("wins").alias("wins"))
        .withColumn(
            "below",
            F.sum(negatives).over(unpartitioned_window().orderBy("range")) - negatives,
        )
    )
    num_examples = total("examples")
    num_pairs = F.sum(positives) * F.sum(negatives)
    return buckets.agg(
        num_examples.alias("examples"),
        safe_divide(F.sum("expected"), num_examples).alias("mean_probability"),
        safe_divide(F.sum(positives), num_examples).alias("true_share"),
        safe_divide(F.sum("squared_error"), num_examples).alias("brier_score"),
        safe_divide(F.sum(col("wins") + positives * col("below")), num_pairs).alias(
            "auc"
        ),
    )


def evaluate_value_predictions(
    predictions: DataFrame, predicted_col: str, actual_col: str, key_col: str
) -> DataFrame:
    """Compute ``examples``, ``predicted_total``, ``true_total`` and ``top_fifth_share``.

    ``top_fifth_share`` is the share of the actual total captured by the top quintile of rows,
    ranked by predicted value.
    """
    ranked = with_position(
        predictions.select(key_col, predicted_col, actual_col),
        [desc(predicted_col), key_col],
    )
    top_quintile_value = when(col("position") * 5 < col("group_size"), col(actual_col))
    return ranked.agg(
        count("*").alias("examples"),
        total(predicted_col).cast("double").alias("predicted_total"),
        total(actual_col).cast("double").alias("true_total"),
        safe_divide(F.sum(top_quintile_value), F.sum(actual_col)).alias(
            "top_fifth_share"
        ),
    )
