"""Schemas and readers for the raw tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

from growthlens.sources.files import Files

SCHEMAS = {
    "user_events": (
        "event_id bigint, user_id bigint, company_id bigint, event_time timestamp_ntz, "
        "event_type string, file_id string, received_at timestamp_ntz"
    ),
    "app_users": "user_id bigint, signup_date date, job_title string, country string",
    "purchases": "customer_id bigint, order_date date, revenue decimal(18,2)",
    "accounts": "account_id bigint, account_name string, region string, segment string",
    "subscriptions": (
        "subscription_id bigint, account_id bigint, plan_name string, seats int, "
        "mrr decimal(10,2), start_date date, end_date date"
    ),
    "merchants": (
        "merchant_id bigint, merchant_name string, country string, tier string, onboarded_at date"
    ),
    "payments": (
        "transaction_id bigint, merchant_id bigint, customer_id bigint, created_at timestamp_ntz, "
        "amount decimal(18,2), currency string, payment_method string, status string"
    ),
    "payment_events": (
        "transaction_id bigint, event_time timestamp_ntz, event_type string, reason_code string, "
        "received_at timestamp_ntz"
    ),
    "fx_rates": "rate_date date, currency string, rate_to_eur decimal(12,6)",
    "inventory": "sku string, inventory_date date, inventory_qty int",
    "supplier_orders": (
        "supplier_id bigint, plant string, order_date date, spend decimal(18,2), "
        "delivery_date date, units_delivered int"
    ),
    "employees": (
        "employee_id bigint, manager_id bigint, employee_name string, company string, salary int"
    ),
}

# Process a backlog in micro-batches of this many files, so a failure replays only one batch.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    path = f"{data_dir}/{table_name}.parquet"
    if Files(spark, path).is_file(path):
        # The file source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    # By default, Spark would skip new files that are over a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)
