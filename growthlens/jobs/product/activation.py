"""First-week activation metrics (file creation and sharing) and retention by activation status."""

from pyspark.sql import DataFrame, SparkSession

from growthlens.functions.numbers import safe_divide
from growthlens.jobs.product.events import FILE_CREATED, FILE_SHARED
from growthlens.operators import activation
from growthlens.sources.tables import read_table


def _compute_activation_rates(
    spark: SparkSession, data_dir: str, **required_events: list[str]
) -> DataFrame:
    users = read_table(spark, data_dir, "app_users")
    monthly_counts = activation.activation(
        users, read_table(spark, data_dir, "user_events"), required_events
    )
    return monthly_counts.withColumn(
        "activation_rate", safe_divide("activated_users", "signed_up_users")
    )


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of users who created a file within seven days, per signup month."""
    return _compute_activation_rates(spark, data_dir, activated_users=[FILE_CREATED])


def activation_all_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of users who created and shared a file within seven days, per signup month."""
    return _compute_activation_rates(
        spark, data_dir, activated_users=[FILE_CREATED, FILE_SHARED]
    )


def activation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-week activation and full activation rates per signup month.

    A user is activated by creating a file, and fully activated by also sharing one, in either
    order. The first week runs from midnight on the signup date to midnight seven days later. Users
    without events are included in the denominator, so the rates measure onboarding across all
    signups.
    """
    monthly_rates = _compute_activation_rates(
        spark,
        data_dir,
        activated_users=[FILE_CREATED],
        fully_activated_users=[FILE_CREATED, FILE_SHARED],
    )
    return monthly_rates.select(
        "signup_month",
        "signed_up_users",
        "activated_users",
        "activation_rate",
        "fully_activated_users",
        safe_divide("fully_activated_users", "signed_up_users").alias(
            "full_activation_rate"
        ),
    )


def retention_by_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly retention of activated and non-activated users.

    A user is activated by creating a file in their first week. The comparison shows whether
    activation is worth optimizing. Each signup month has up to two cohorts, each with a row for
    every month through the end of the event log.
    """
    users = read_table(spark, data_dir, "app_users")
    events = read_table(spark, data_dir, "user_events")
    return activation.retention_by_activation(users, events, FILE_CREATED)
