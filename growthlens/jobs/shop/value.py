"""Historical and predicted lifetime value (LTV) of individual shop customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report, write_model_metrics
from growthlens.models.evaluation import evaluate_value_predictions
from growthlens.models.lifetime_value import predict_revenue
from growthlens.operators.quality import non_null
from growthlens.operators.ranking import value_tiers
from growthlens.sources.outputs import new_run_folder
from growthlens.sources.tables import read_table


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer decile's share of total revenue, starting with the highest value.

    Measures revenue concentration. Decile boundaries are exact, and ties are broken by ascending
    customer ID.
    """
    purchases = non_null(read_table(spark, data_dir, "purchases"), "order_date")
    deciles = value_tiers(purchases, 10, entity="customer_id", amount="revenue")
    return format_report(deciles, tier="decile")


def ltv_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = date(2026, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Predict each existing customer's revenue for the given number of months from ``cutoff``.

    Writes evaluation metrics to the ``quality`` table, using those months as the holdout.
    """
    predictions = predict_revenue(
        read_table(spark, data_dir, "purchases"), cutoff, months
    )
    metrics = evaluate_value_predictions(
        predictions, "predicted_revenue", "next_revenue", "customer_id"
    )
    write_model_metrics(metrics, out_dir or new_run_folder(spark, "ltv_prediction"))
    return format_report(predictions.drop("next_revenue"))
