"""Check that sketch-based jobs stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from growthlens.jobs.catalog import get_reference_sql
from growthlens.jobs.people.salaries import approx_median_salary
from growthlens.jobs.product.engagement import approx_active_users
from growthlens.jobs.product.retention import approx_retention_matrix
from growthlens.jobs.product.sessions import approx_session_quantiles, session_metrics
from growthlens.operators import sketches
from tests.support import day, query_tables, collect_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def get_users_by_period(grain: str, data_dir: str) -> dict:
    sql = f"""
        SELECT date_trunc('{grain}', event_time)::DATE, list(DISTINCT user_id)
        FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
    """
    return {
        period: set(users)
        for period, users in collect_rows(query_tables(data_dir, sql))
    }


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def assert_quantiles(
    result_df, data_dir: str, sql: str, quantiles: list[float], error: float
) -> None:
    values_by_group = defaultdict(list)
    for group, value in collect_rows(query_tables(data_dir, sql)):
        values_by_group[group].append(value)
    actual_rows = collect_rows(result_df)
    assert len(actual_rows) == len(values_by_group)
    for group, count, *estimates in actual_rows:
        values = np.array(values_by_group[group])
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + error
            assert (values <= estimate).mean() >= quantile - error


def test_trailing_active_users(spark, data_dir):
    users = get_users_by_period("day", data_dir)
    actual_rows = sorted(collect_rows(approx_active_users(spark, data_dir)))
    num_days = (max(users) - min(users)).days + 1 if users else 0
    assert [row[0] for row in actual_rows] == [
        min(users) + timedelta(n) for n in range(num_days)
    ]
    for date, *estimates in actual_rows:
        for window_days, estimate in zip((1, 7, 28, 90), estimates, strict=True):
            exact = len(
                set().union(
                    *[users.get(date - timedelta(n), ()) for n in range(window_days)]
                )
            )
            assert is_close(estimate, exact, exact) and (estimate == 0) == (exact == 0)


def test_retention_matrix(spark, data_dir):
    users = get_users_by_period("month", data_dir)
    actual_rows = collect_rows(approx_retention_matrix(spark, data_dir))
    month_pairs = [
        (month, later_month)
        for month in users
        for later_month in users
        if later_month >= month
    ]
    assert sorted(row[:2] for row in actual_rows) == sorted(month_pairs)
    for month, later_month, active, retained in actual_rows:
        max_cardinality = max(len(users[month]), len(users[later_month]))
        assert is_close(active, len(users[month]), len(users[month]))
        assert is_close(
            retained, len(users[month] & users[later_month]), max_cardinality
        )
        assert retained == active if month == later_month else 0 <= retained <= active


def test_session_quantiles(spark, data_dir):
    sql = f"""
        SELECT date_trunc('month', session_start)::DATE, duration_minutes
        FROM ({get_reference_sql(session_metrics)})
    """
    result_df = approx_session_quantiles(spark, data_dir)
    assert_quantiles(result_df, data_dir, sql, [0.5, 0.9, 0.99], error=0.005)


def test_salary_quartiles(spark, data_dir):
    sql = "SELECT company, salary FROM employees WHERE salary IS NOT NULL"
    result_df = approx_median_salary(spark, data_dir)
    assert_quantiles(result_df, data_dir, sql, [0.25, 0.5, 0.75], error=0.01)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    jan_31_df = spark.range(0, 400_000).withColumn("event_time", lit(day("2024-01-31")))
    feb_1_df = spark.range(300_000, 600_000).withColumn(
        "event_time", lit(day("2024-02-01"))
    )
    events_df = jan_31_df.union(feb_1_df)
    daily_df = sketches.daily_user_sketches(events_df, entity="id")
    monthly_df = sketches.monthly_user_sketches(events_df, entity="id")
    assert all(len(sketch) < 17_000 for _, sketch in collect_rows(daily_df))
    assert all(len(sketch) < 263_000 for _, sketch in collect_rows(monthly_df))

    *_, two_day_users = max(
        collect_rows(sketches.estimate_trailing_users(daily_df, [2]))
    )
    assert is_close(two_day_users, 600_000, 600_000)
    ((*_, retained),) = collect_rows(
        sketches.retention_matrix(monthly_df).filter("later_month > month")
    )
    assert is_close(retained, 100_000, 400_000)
