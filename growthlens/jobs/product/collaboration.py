"""User collaboration groups derived from file activity."""

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report
from growthlens.operators.components import group_by_shared_items
from growthlens.sources.tables import read_table


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked, directly or transitively, by common files.

    A user with no files in common with anyone else forms a single-member group.
    """
    groups = group_by_shared_items(
        read_table(spark, data_dir, "user_events"), "user_id", "file_id"
    )
    return format_report(
        groups,
        group_size="group_users",
        group_items="group_files",
        joint_items="joint_files",
    )
