from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import floor

from growthlens.functions.clock import micros_between, minutes_between, time_bucket
from growthlens.functions.numbers import safe_divide, safe_divide_rounded
from growthlens.functions.periods import (
    add_periods,
    truncate_to_period,
    periods_between,
)
from tests.support import at, day, collect_rows


@pytest.mark.parametrize(
    "kind, unit", [("bigint", 1), ("decimal(18,2)", Decimal("0.01"))]
)
def test_safe_divide_rounded_rounds_half_away_from_zero(frame, kind, unit):
    pairs = [
        (numerator * unit, denominator * unit)
        for numerator in range(-120, 121)
        for denominator in (800, -160, 7)
    ]
    result_df = frame(f"top {kind}, bottom {kind}", pairs).select(
        safe_divide_rounded("top", "bottom", 4)
    )
    quotients = [Decimal(numerator) / denominator for numerator, denominator in pairs]
    expected = [
        quotient.quantize(Decimal("1e-4"), ROUND_HALF_UP) for quotient in quotients
    ]
    assert collect_rows(result_df) == [(float(value),) for value in expected]


def test_safe_divide_returns_null_for_zero_denominator_or_null_input(frame):
    df = frame("top int, bottom int", [(1, 0), (None, 2), (1, None)])
    result_df = df.select(
        safe_divide("top", "bottom"), safe_divide_rounded("top", "bottom", 2)
    )
    assert collect_rows(result_df) == [(None, None)] * 3


@pytest.mark.parametrize(
    "grain, start, next_start, distance",
    [
        ("day", "2023-12-31", "2024-01-01", 61),
        ("week", "2023-12-25", "2024-01-01", 9),
        ("month", "2023-12-01", "2024-01-01", 3),
        ("quarter", "2023-10-01", "2024-01-01", 1),
        ("year", "2023-01-01", "2024-01-01", 1),
    ],
)
def test_period_arithmetic_across_year_end_and_leap_day(
    frame, grain, start, next_start, distance
):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz", [("2023-12-31 23:59:59", "2024-03-01")]
    )
    start_period = truncate_to_period("a", grain)
    end_period = truncate_to_period("b", grain)
    result_df = df.select(
        start_period,
        add_periods(start_period, 1, grain),
        periods_between(start_period, end_period, grain),
    )
    assert collect_rows(result_df) == [(day(start), day(next_start), distance)]


def test_truncate_to_period_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        truncate_to_period("time", "fortnight")


def test_elapsed_time_ignores_dst_in_session_time_zone(frame):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [("2025-03-09 01:45", "2025-03-09 03:15:00.000001")],
    )
    result_df = df.select(micros_between("a", "b"), floor(minutes_between("a", "b")))
    assert collect_rows(result_df) == [(90 * 60_000_000 + 1, 90)]


def test_time_buckets_have_same_width_before_unix_epoch(frame):
    df = frame(
        "time timestamp_ntz", [("1969-12-31 23:59",), ("1970-01-01 00:29:59.999999",)]
    )
    buckets_df = df.select(time_bucket("time", timedelta(minutes=30)))
    assert collect_rows(buckets_df) == [
        (at("1969-12-31 23:30"),),
        (at("1970-01-01 00:00"),),
    ]
