import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from growthlens.plans.skew import hot_keys, salted_join
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third with key 7, a third with null keys, a third with distinct keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id"))
    return spark.range(30_000).select("id", key.alias("key"))


def test_hot_keys_returns_only_frequent_keys(rows):
    assert rows.agg(hot_keys("key")).first()[0] == [7]
    assert rows.filter("id < 100").agg(hot_keys("key")).first()[0] == []


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", [[], [7, 4, -1]])
def test_salted_join_matches_unsalted_join(spark, rows, hot, how):
    lookup = spark.range(100).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    expected = collect_rows(rows.join(lookup, "key", how))
    assert_rows(salted_join(rows, lookup, "key", hot, "id", how), expected)


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, rows, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    lookup = spark.range(100).toDF("key")
    joined = salted_join(rows, lookup, "key", [7], "id", "left")
    partition_sizes = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in collect_rows(partition_sizes)) < 30_000 / 8
