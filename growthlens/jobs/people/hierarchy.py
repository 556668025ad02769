"""Jobs that traverse the employee reporting hierarchy to any depth."""

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report
from growthlens.operators.hierarchy import descendants, roll_up_hierarchy, trace_roots
from growthlens.sources.tables import read_table

_HIERARCHY_COLUMNS = {"key": "employee_id", "parent": "manager_id"}


def hierarchy_descendants(
    spark: SparkSession, data_dir: str, *, root: int = 1
) -> DataFrame:
    """Return all direct and indirect reports of a manager, with their level and name path.

    Direct reports are at level 1. The manager is excluded from both the rows and the paths.
    """
    employees = read_table(spark, data_dir, "employees")
    return descendants(employees, root, name="employee_name", **_HIERARCHY_COLUMNS)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the headcount, payroll and number of levels below each employee.

    Gives the size and cost of each manager's organisation, excluding the manager. In a cycle, each
    of the other members is counted once.
    """
    rollup = roll_up_hierarchy(
        read_table(spark, data_dir, "employees"), amount="salary", **_HIERARCHY_COLUMNS
    )
    return format_report(rollup, reports_amount="reports_payroll")


def hierarchy_root_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each employee's reporting chain, detecting missing managers and cycles.

    Any ``status`` other than ``rooted`` is a data quality issue, and ``top_id`` identifies where to
    fix it.
    """
    return trace_roots(read_table(spark, data_dir, "employees"), **_HIERARCHY_COLUMNS)
