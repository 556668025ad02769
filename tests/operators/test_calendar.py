from growthlens.operators.calendar import (
    build_calendar_spine,
    fill_series_gaps,
    build_spine_from_data,
)
from tests.support import assert_rows, day

MOVEMENTS_SCHEMA = "shop string, period date, units int"


def test_spine_includes_both_bounds(spark):
    months = build_calendar_spine(spark, day("2023-11-30"), day("2024-01-01"), "month")
    assert_rows(
        months, [(day("2023-11-01"),), (day("2023-12-01"),), (day("2024-01-01"),)]
    )
    assert (
        build_calendar_spine(spark, day("2024-02-28"), day("2024-03-01"), "day").count()
        == 3
    )


def test_spine_is_empty_for_reversed_range(spark):
    assert_rows(
        build_calendar_spine(spark, day("2024-03-02"), day("2024-03-01"), "day"), []
    )


def test_spine_from_data_starts_at_period_of_earliest_timestamp(frame):
    events = frame(
        "time timestamp_ntz", [("2024-01-31 23:00",), (None,), ("2024-02-06 01:00",)]
    )
    assert_rows(
        build_spine_from_data(events, "time", ["week", "month"]),
        [
            ("week", day("2024-01-29")),
            ("week", day("2024-02-05")),
            ("month", day("2024-01-01")),
            ("month", day("2024-02-01")),
        ],
    )


def test_gap_fill_defaults_to_per_key_date_range(frame):
    movements = frame(
        MOVEMENTS_SCHEMA,
        [("a", "2024-01-01", 1), ("a", "2024-01-03", 2), (None, "2024-01-09", 5)],
    )
    assert_rows(
        fill_series_gaps(movements, "day", by=["shop"], totals=["units"]),
        [
            ("a", day("2024-01-01"), 1),
            ("a", day("2024-01-02"), 0),
            ("a", day("2024-01-03"), 2),
            (None, day("2024-01-09"), 5),
        ],
    )


def test_gap_fill_keeps_keys_and_balances_from_outside_fixed_range(frame):
    movements = frame(
        MOVEMENTS_SCHEMA, [("early", "2020-05-05", 7), ("late", "2030-01-01", 9)]
    )
    first, last = day("2024-01-01"), day("2024-02-01")
    assert_rows(
        fill_series_gaps(
            movements, "month", by=["shop"], balances=["units"], first=first, last=last
        ),
        [
            ("early", first, 7),
            ("early", last, 7),
            ("late", first, 0),
            ("late", last, 0),
        ],
    )


def test_ungrouped_gap_fill_covers_range_for_empty_input(frame):
    first, last = day("2024-01-01"), day("2024-01-02")
    filled = fill_series_gaps(
        frame(MOVEMENTS_SCHEMA, []), "day", totals=["units"], first=first, last=last
    )
    assert_rows(filled, [(first, 0), (last, 0)])


def test_gap_fill_is_empty_for_reversed_range(frame):
    movements = frame(
        MOVEMENTS_SCHEMA,
        [("a", f"2024-01-0{day_of_month}", 1) for day_of_month in range(1, 8)],
    )
    first, last = day("2024-01-05"), day("2024-01-02")
    assert_rows(
        fill_series_gaps(movements, "day", totals=["units"], first=first, last=last), []
    )
