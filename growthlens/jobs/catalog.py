"""Job discovery and reference SQL lookup."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from growthlens import jobs

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not name.startswith("_") and leading_params == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in the job packages that take ``(spark, data_dir)``, by name."""
    jobs_by_name = {}
    for info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            import_module(info.name), inspect.isfunction
        ):
            if function.__module__ == info.name and _is_job(name, function):
                jobs_by_name[name] = function
    return jobs_by_name


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query over the raw tables, or None for approximate jobs."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
