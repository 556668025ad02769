"""Test that jobs stay distributed when a hot key or duplicated row is a third of each table."""

import json
import re
import subprocess
import sys
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from growthlens.jobs.catalog import discover_jobs
from tests.skewed_run import BURST_SUFFIX, JOB_PROPERTY, NUM_ROWS

parametrize_all_jobs = pytest.mark.parametrize("name", discover_jobs())


@dataclass
class JobTrace:
    """A job's physical plans and the maximum number of shuffle records read by a single task."""

    plans: set[str] = field(default_factory=set)
    largest_task: int = 0


@pytest.fixture(scope="module")
def traces(request, tmp_path_factory) -> dict[str, JobTrace]:
    work_dir = tmp_path_factory.mktemp("skewed")
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    command = [sys.executable, "-m", "tests.skewed_run", str(work_dir), *job_names]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=1800)

    traces_by_job = defaultdict(JobTrace)
    plans = {}
    traces_by_stage = {}
    (event_log,) = (work_dir / "log").glob("local-*")
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            event_type = event["Event"].rpartition("SparkListener")[2]
            if event_type == "SQLExecutionStart":
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event_type == "JobStart":
                properties = event["Properties"]
                trace = traces_by_job[properties[JOB_PROPERTY]]
                trace.plans.add(plans.get(properties.get("spark.sql.execution.id"), ""))
                traces_by_stage.update(dict.fromkeys(event["Stage IDs"], trace))
            elif event_type == "TaskEnd" and "Task Metrics" in event:
                trace = traces_by_stage[event["Stage ID"]]
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                trace.largest_task = max(trace.largest_task, records_read)
    return dict(traces_by_job)


@parametrize_all_jobs
def test_no_task_reads_half_of_hot_key_rows(traces, name):
    assert traces[name].largest_task < NUM_ROWS / 6


@pytest.mark.parametrize(
    "name",
    [
        name + BURST_SUFFIX
        for name in discover_jobs()
        if "funnel" in name or "session_" in name
    ],
)
def test_no_task_reads_half_of_30_minute_event_burst(traces, name):
    assert traces[name].largest_task < NUM_ROWS / 6


@parametrize_all_jobs
def test_plans_have_no_keyless_joins_or_python_udfs(traces, name):
    slow_operators = re.compile(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    )
    assert not slow_operators.findall("\n".join(traces[name].plans))


@parametrize_all_jobs
def test_only_fx_rates_are_explicitly_broadcast(traces, name):
    assert all(
        "fx_rates" in plan for plan in traces[name].plans if "BroadcastExchange" in plan
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("stockout_islands", "EqualTo(inventory_qty,0)"),
        (
            "purchase_funnel_report",
            "In(event_type, [add_to_cart,purchase,view_product])",
        ),
        ("monthly_mrr", "LessThan(start_date,2025-07-01)"),
        ("dau_wau_stickiness", "GreaterThanOrEqual(event_time,2024-12-30T00:00)"),
        ("cohort_retention_dense", "LessThan(event_time,2025-07-01T00:00)"),
        ("daily_volume_change", "LessThan(created_at,2024-03-07T00:00)"),
        ("cohort_retention", "ReadSchema: struct<customer_id:bigint,order_date:date>"),
        ("stream_sessions", "Scan ExistingRDD\nOutput [2]: [user_id"),
        (
            "session_summary",
            "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(traces, name, expected):
    assert expected in "\n".join(traces[name].plans)
