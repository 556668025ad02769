"""Run jobs on skewed tables with settings that simulate large scale, and record Spark's event log.

This needs its own SparkSession, so ``test_scale`` runs it as a subprocess.
"""

import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb

from growthlens.jobs.catalog import discover_jobs
from growthlens.session import build_session

NUM_ROWS = 48_000
JOB_PROPERTY = "growthlens.job"
BURST_SUFFIX = " in a burst"
_NUM_FILES = 16

# In tables that allow duplicates, every third row duplicates row 0; i is the source row of row n.
# Another third of the rows are distinct, but share hot key 1 and fall within `span` seconds.
_BASE_ROWS_SQL = f"""
    SELECT
        n,
        if(n % 3 = 0 AND {{copies}}, 0, n) AS i,
        if(i % 3 = 1, 1, 2 + i % 4001) AS key,
        TIMESTAMP '2025-12-12' + to_seconds(i * 7919 % if(key = 1, {{span}}, 40 * 86400)) AS moment,
        moment::DATE AS day
    FROM range({NUM_ROWS}) AS numbers(n)
"""
_EVENT_TYPES_SQL = (
    "['view_product', 'add_to_cart', 'purchase', 'file_created', 'file_shared']"
)
_TABLES_WITH_DUPLICATES = {
    "user_events": f"""i AS event_id, key AS user_id, key AS company_id, moment AS event_time,
        {_EVENT_TYPES_SQL}[1 + i % 5] AS event_type, 'f' || i AS file_id, moment AS received_at""",
    "purchases": "key AS customer_id, day AS order_date, (i % 7)::DECIMAL(18, 2) AS revenue",
    "payments": """i AS transaction_id, key AS merchant_id, i % 9001 AS customer_id,
        moment AS created_at, (i % 97)::DECIMAL(18, 2) AS amount, 'USD' AS currency,
        'card' AS payment_method, 'authorized' AS status""",
    "payment_events": """key AS transaction_id, moment AS event_time,
        if(i % 7 = 1, 'failed', 'authorized') AS event_type, 'none' AS reason_code,
        moment AS received_at""",
    "inventory": "'sku' || key AS sku, day AS inventory_date, (i % 2 * i)::INT AS inventory_qty",
    "supplier_orders": """i AS supplier_id, 'plant' || key AS plant, day AS order_date,
        i::DECIMAL(18, 2) AS spend, day AS delivery_date, 1 AS units_delivered""",
}
_TABLES_WITHOUT_DUPLICATES = {
    "app_users": "n AS user_id, day AS signup_date, 'x' AS job_title, 'c' || key AS country",
    "accounts": "n AS account_id, 'x' AS account_name, 'r' || key % 9 AS region, 's' AS segment",
    "subscriptions": """n AS subscription_id, key AS account_id, 'team' AS plan_name, 1 AS seats,
        (1 + n % 50)::DECIMAL(10, 2) AS mrr, day AS start_date,
        if(n % 2 = 0, NULL, day + 20) AS end_date""",
    "merchants": """n AS merchant_id, 'x' AS merchant_name, 'c' || key AS country, 'basic' AS tier,
        day AS onboarded_at""",
    "fx_rates": "DISTINCT day AS rate_date, 'USD' AS currency, 0.9::DECIMAL(12, 6) AS rate_to_eur",
    "employees": """n + 1 AS employee_id, if(key = 1, 2, nullif(n // 40, 0)) AS manager_id,
        'x' AS employee_name, 'c' || key AS company, 100 AS salary""",
}

# Disable automatic broadcast joins and partition coalescing, and lower the skew threshold to 4 KB.
_LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.files.minPartitionNum": str(_NUM_FILES),
    "spark.shuffle.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
}


def write_tables(data_dir: Path, span: int) -> None:
    for name, columns in {
        **_TABLES_WITH_DUPLICATES,
        **_TABLES_WITHOUT_DUPLICATES,
    }.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        base_sql = _BASE_ROWS_SQL.format(
            copies=name in _TABLES_WITH_DUPLICATES, span=span
        )
        num_files = 1 if name == "fx_rates" else _NUM_FILES
        for part in range(num_files):
            rows = duckdb.sql(
                f"SELECT {columns} FROM ({base_sql}) WHERE n % {num_files} = {part}"
            )
            rows.write_parquet(str(data_dir / f"{name}.parquet" / f"{part}.parquet"))


def main(work_dir: Path, job_names: list[str]) -> None:
    write_tables(work_dir / "spread", span=40 * 86400)
    write_tables(work_dir / "burst", span=1800)
    (work_dir / "log").mkdir()
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(work_dir / "log"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session(
        "local[*]", {"spark.driver.memory": "6g", **_LARGE_SCALE_CONF, **event_log_conf}
    )
    spark.sparkContext.setLogLevel("ERROR")

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, name)
        data_dir = work_dir / ("burst" if name.endswith(BURST_SUFFIX) else "spread")
        result_df = discover_jobs()[name.removesuffix(BURST_SUFFIX)](
            spark, str(data_dir)
        )
        result_df.write.format("noop").mode("append").save()

    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(run_job, job_names))
    spark.stop()


if __name__ == "__main__":
    main(Path(sys.argv[1]), sys.argv[2:])
