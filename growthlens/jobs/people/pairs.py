"""Jobs that pair adjacent employees in id order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from growthlens.operators.pairing import swap_pairs
from growthlens.sources.tables import read_table


def swap_pairs_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each odd id with the next even id, leaving an employee unpaired if either is missing.

    Unlike in ``swap_pairs_by_position``, pairs are stable when other employees join or leave.
    """
    employees = read_table(spark, data_dir, "employees")
    return swap_pairs(employees, "employee_id", "employee_name", mode="id")


def swap_pairs_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair adjacent employees in id order, ignoring gaps in the ids.

    An employee keeps their original name if their partner's name is null. Only the last employee
    can be left unpaired.
    """
    employees = read_table(spark, data_dir, "employees")
    pairs = swap_pairs(employees, "employee_id", "employee_name", mode="position")
    return pairs.withColumn("swapped_name", coalesce("swapped_name", "original_name"))
