"""Salary medians and quartiles per company. Employees with a null salary are excluded."""

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report
from growthlens.operators import ranking
from growthlens.operators.quality import non_null
from growthlens.operators.sketches import approx_quantiles
from growthlens.sources.tables import read_table


def median_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one or two median employees in each company, ranked by salary and then id.

    Returns actual rows, without interpolation, for use as pay benchmarks.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "employee_id", "company", "salary"
    )
    employees_with_salary = non_null(employees, "salary")
    median_employees = ranking.median_rows(
        employees_with_salary, ["company"], ["salary", "employee_id"]
    )
    return format_report(median_employees.drop("group_size"))


def approx_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quartiles per company in a single pass, without sorting.

    Each estimate is an actual salary at that company. For the exact median, see ``median_rows``.
    """
    employees = read_table(spark, data_dir, "employees")
    quartiles = {"p25_salary": 0.25, "median_salary": 0.5, "p75_salary": 0.75}
    estimates = approx_quantiles(employees, ["company"], "salary", quartiles)
    return format_report(estimates, count="employees")
