import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from growthlens.operators.quality import audit_source
from tests.support import assert_rows


def measure_peak_task_memory(df: DataFrame) -> int:
    """Run a query and return the peak bytes used by hash tables and sorts that share a task."""
    subtree_bytes = []

    def visit(node) -> int:
        children = node.children()
        peak = node.metrics().get("peakMemory")
        child_bytes = [visit(children.apply(index)) for index in range(children.size())]
        combine = max if node.nodeName() == "Union" else sum
        subtree_bytes.append(
            combine(child_bytes) + (peak.get().value() if peak.isDefined() else 0)
        )
        return 0 if node.nodeName() == "Exchange" else subtree_bytes[-1]

    df.collect()
    visit(df._jdf.queryExecution().executedPlan())
    return max(subtree_bytes)


def test_audit_peak_memory_is_comparable_to_count_by_key(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    key = xxhash64("id").alias("key")
    source_df = spark.range(200_000, numPartitions=2).select(
        key, col("id").alias("time")
    )
    parent_df = spark.range(10, 200_010, numPartitions=2).select(key)
    baseline_bytes = measure_peak_task_memory(
        source_df.groupBy("key").count().agg(F.max("count"))
    )
    assert (
        0
        < measure_peak_task_memory(
            audit_source(source_df, parent_df, key="key", time="time")
        )
        < 2 * baseline_bytes
    )


@pytest.mark.parametrize("row_id", [None, "id"])
@pytest.mark.parametrize(
    "parent_keys, unknown", [([1, 1, 3, None], 3), ([1, 2], 0), ([], 5)]
)
def test_parent_keys_only_affect_unknown_reference_count(
    frame, parent_keys, unknown, row_id
):
    source_df = frame(
        "id bigint, key bigint, time int",
        [(1, 1, 5), (2, 1, -1), (3, 2, None), (3, 2, None), (4, 2, 5), (5, None, 5)],
    )
    parent_df = frame("key bigint", [(key,) for key in parent_keys])
    rules = {"negative_time": col("time") < 0}
    assert_rows(
        audit_source(
            source_df, parent_df, key="key", time="time", row_id=row_id, rules=rules
        ),
        [
            ("repeated_row", 6, 1),
            ("missing_value", 6, 3),
            ("unknown_reference", 6, unknown),
            ("negative_time", 6, 1),
        ],
    )
