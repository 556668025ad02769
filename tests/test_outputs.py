"""Test the tables that reports write and their output locations."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from growthlens.jobs.catalog import discover_jobs
from growthlens.sources.outputs import get_shared_folder, write_table
from tests.support import assert_rows

# Maps each report to its outputs: (table name, job that defines it, additional columns).
STORED_OUTPUTS = {
    "payment_authorization_report": [
        ("merchant_monthly", "merchant_authorization", []),
        ("authorization_drops", "authorization_rate_drop", []),
    ],
    "merchant_health_report": [
        ("authorized_totals", "merchant_authorized_totals", []),
        ("status_rates", "merchant_status_rates", []),
        ("top_merchants", "top_merchant_per_country", []),
    ],
    "regional_mrr_report": [
        ("region_mrr", "active_mrr_by_region", []),
        ("top_accounts", "top_accounts_by_mrr", ["place"]),
    ],
    "file_engagement_report": [
        ("sessions", "session_metrics", ["shares"]),
        ("sharing_rate", "session_share_with_event", []),
        ("before_after_sharing", "sessions_before_after", []),
    ],
}


def test_merchant_totals_are_written_in_descending_order(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    discover_jobs()["merchant_health_report"](spark, awkward_dir, out_dir=str(tmp_path))
    files = sorted((tmp_path / "authorized_totals").glob("part-*"))
    amounts = pa.concat_tables(map(pq.read_table, files))[
        "authorized_amount"
    ].to_pylist()
    assert len(files) > 1
    assert amounts == sorted(amounts, reverse=True)


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    written_df = write_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), str(tmp_path / "table"))
    assert_rows(written_df, [(0,)])


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))
