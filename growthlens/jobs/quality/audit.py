"""Data quality checks on the main source tables, to review before relying on downstream reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from growthlens.operators.quality import arrival_delay_distribution, audit_source
from growthlens.sources.tables import read_table


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sources for duplicates, null keys or timestamps, orphan keys and reversed intervals."""

    def audit_table(
        table: str, parent_table: str, key_col: str, time_col: str, **options
    ) -> DataFrame:
        source_df = read_table(spark, data_dir, table)
        parent_df = read_table(spark, data_dir, parent_table)
        violation_counts = audit_source(
            source_df, parent_df, key=key_col, time=time_col, **options
        )
        return violation_counts.select(lit(table).alias("source_table"), "*")

    interval_rules = {"reversed_interval": col("end_date") < col("start_date")}
    audits = [
        audit_table(
            "user_events", "app_users", "user_id", "event_time", row_id="event_id"
        ),
        audit_table(
            "subscriptions",
            "accounts",
            "account_id",
            "start_date",
            rules=interval_rules,
        ),
        audit_table(
            "payments",
            "merchants",
            "merchant_id",
            "created_at",
            row_id="transaction_id",
        ),
        audit_table("payment_events", "payments", "transaction_id", "event_time"),
    ]
    return reduce(DataFrame.unionByName, audits)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delay in days for both event logs, to show when daily metrics are final."""

    def profile_delays(table: str) -> DataFrame:
        events = read_table(spark, data_dir, table)
        distribution = arrival_delay_distribution(
            events, time="event_time", arrival="received_at"
        )
        return distribution.select(lit(table).alias("source_table"), "*")

    return profile_delays("user_events").unionByName(profile_delays("payment_events"))
