import pytest
from pyspark.sql.functions import col, dayofmonth

from growthlens.operators import timeseries
from growthlens.operators.runs import find_consecutive_day_runs
from tests.support import assert_rows, day

READINGS_SCHEMA = "sku string, date date, qty int"


@pytest.fixture(scope="module")
def readings(frame):
    return frame(
        READINGS_SCHEMA,
        [
            ("A", "2026-01-01", 100),
            ("A", "2026-01-03", 90),
            ("A", "2026-01-05", 80),
            ("B", "2026-01-02", 50),
            ("B", "2026-01-04", 60),
        ],
    )


def test_latest_reading_per_key(readings):
    assert_rows(
        timeseries.latest(readings, ["sku"], "date"),
        [("A", day("2026-01-05"), 80), ("B", day("2026-01-04"), 60)],
    )


def test_latest_with_previous_ignores_duplicate_readings(readings):
    result_df = timeseries.latest_with_previous(
        readings.union(readings), ["sku"], "date", "qty"
    )
    assert_rows(result_df.drop("latest_time"), [("A", 80, 90), ("B", 60, 50)])


def test_consecutive_day_runs_end_at_restock_or_missing_day(frame):
    qty_by_day = {1: 0, 2: 0, 3: 0, 4: 15, 5: 0, 6: 0, 8: 0}
    inventory_df = frame(
        READINGS_SCHEMA,
        [("A", f"2026-01-0{date}", qty) for date, qty in qty_by_day.items()],
    )
    assert_rows(
        find_consecutive_day_runs(
            inventory_df, ["sku"], "date", col("qty") == 0, min_length=2
        ),
        [
            ("A", day("2026-01-01"), day("2026-01-03"), 3),
            ("A", day("2026-01-05"), day("2026-01-06"), 2),
        ],
    )


def test_running_total_resets_each_year_but_growth_does_not(frame):
    qty_by_date = {
        "2025-01-09": 1000,
        "2025-02-09": 1200,
        "2025-03-09": 1500,
        "2026-02-09": 300,
    }
    deliveries_df = frame(
        READINGS_SCHEMA, [("TX", *delivery) for delivery in qty_by_date.items()]
    )
    assert_rows(
        timeseries.running_totals(deliveries_df, ["sku"], "date", "qty").drop(
            "sku", "period"
        ),
        [(1000, 1000, None), (1200, 2200, 0.2), (1500, 3700, 0.25), (300, 300, -0.8)],
    )


@pytest.mark.parametrize(
    "frame_kind, means", [("days", [100, 95, 85]), ("rows", [100, 95, 90])]
)
def test_day_and_row_window_frames_differ_when_days_are_missing(
    readings, frame_kind, means
):
    rolling_df = timeseries.rolling_mean(
        readings, ["sku"], "date", "qty", 3, frame_kind
    )
    result_df = rolling_df.filter("sku = 'A'").select(dayofmonth("day"), "rolling_mean")
    assert_rows(result_df, zip([1, 3, 5], means))


@pytest.mark.parametrize("kind", ["decimal(10,2)", "double"])
def test_rolling_mean_of_fractional_readings(frame, kind):
    usage_df = frame(
        f"date date, load {kind}", [("2022-05-01", 62.4), ("2022-05-02", 58.15)]
    )
    rolling_df = timeseries.rolling_mean(usage_df, [], "date", "load")
    assert_rows(rolling_df, [(day("2022-05-01"), 62.4), (day("2022-05-02"), 60.28)])
