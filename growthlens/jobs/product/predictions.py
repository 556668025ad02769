"""Product usage models: churn prediction, segmentation, DAU forecasting and causal inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from growthlens.functions.periods import truncate_to_period
from growthlens.jobs.product.events import FILE_SHARED, PURCHASE
from growthlens.jobs.report import write_model_metrics
from growthlens.models.churn import predict_churn
from growthlens.models.effect import estimate_first_action_effect
from growthlens.models.evaluation import evaluate_classifier
from growthlens.models.forecast import forecast_active_users
from growthlens.models.segments import segment
from growthlens.operators.quality import non_null
from growthlens.sources.outputs import new_run_folder
from growthlens.sources.tables import read_table


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    month: date = date(2026, 5, 1),
) -> DataFrame:
    """Predict the probability that each user active in ``month`` is inactive the following month.

    Writes evaluation metrics to the ``quality`` table, using the following month as the holdout.
    """
    events = read_table(spark, data_dir, "user_events")
    predictions = predict_churn(events, read_table(spark, data_dir, "app_users"), month)
    metrics = evaluate_classifier(predictions, "churn_probability", "churned")
    write_model_metrics(metrics, out_dir or new_run_folder(spark, "churn_prediction"))
    return predictions.drop("churned")


def engagement_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster users by active days, files, shares and purchases. Segment 0 is the least engaged.

    Runs k-means on log-transformed counts so that outliers do not dominate the clusters.
    """
    user_features = (
        non_null(read_table(spark, data_dir, "user_events"), "user_id", "event_time")
        .groupBy("user_id")
        .agg(
            count_distinct(truncate_to_period("event_time", "day")).alias(
                "active_days"
            ),
            count_distinct("file_id").alias("files"),
            count_if(col("event_type") == FILE_SHARED).alias("shares"),
            count_if(col("event_type") == PURCHASE).alias("purchases"),
        )
    )
    return segment(
        user_features, ["active_days", "files", "shares", "purchases"], segments
    )


def dau_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2026, 6, 1),
    last: date = date(2026, 6, 30),
) -> DataFrame:
    """Forecast daily active users for a date range from prior history, alongside the actuals.

    Provides a planning baseline. Days with large deviations from it are worth investigating.
    """
    return forecast_active_users(
        read_table(spark, data_dir, "user_events"), first, last
    )


def sharing_effect_estimate(
    spark: SparkSession, data_dir: str, *, days: int = 28
) -> DataFrame:
    """Estimate the effect of a user's first file share on active days, using matched controls.

    Controls are similar users who had not shared. Returns one row per tenure at the time of the
    share plus an overall row, with a 95% confidence interval where the matches show variance.
    Unlike ``sessions_before_after``, this adjusts for selection bias: engaged users are more
    likely to share in the first place.
    """
    events = read_table(spark, data_dir, "user_events")
    return estimate_first_action_effect(
        events, read_table(spark, data_dir, "app_users"), FILE_SHARED, days
    )
