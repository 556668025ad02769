"""Tests for the authorization and merchant operators. All payment data is synthetic."""

from decimal import Decimal

import pytest

from growthlens.operators import authorization, merchants
from growthlens.operators.currency import (
    ConflictingRatesError,
    validate_rates,
    convert_currency,
)
from tests.support import assert_rows, day, collect_rows

PAYMENTS_SCHEMA = "transaction_id int, merchant_id string, created_at date, amount decimal(18,2), currency string"
NOTIFICATIONS_SCHEMA = "transaction_id int, event_time timestamp_ntz, event_type string"
RATES_SCHEMA = "rate_date date, currency string, rate_to_eur decimal(12,6)"
JAN = day("2026-01-01")
FEB = day("2026-02-01")
MAR = day("2026-03-01")


@pytest.fixture(scope="module")
def payments(frame):
    return frame(
        PAYMENTS_SCHEMA,
        [
            (1, "bakery", "2026-01-09", 40, "GBP"),
            (2, "bakery", "2026-01-09", 25, "EUR"),
            (3, "bakery", "2026-01-10", 60, "GBP"),
            (4, "bakery", "2026-02-01", 300, "EUR"),
            (5, "bakery", "2026-02-02", 7, "EUR"),
        ],
    )


@pytest.fixture(scope="module")
def notices(frame):
    """Events for a retry, duplicate authorization, timestamp tie, reversal and unknown payment."""
    return frame(
        NOTIFICATIONS_SCHEMA,
        [
            (1, "2026-01-09 08:00", "failed"),
            (1, "2026-01-09 08:10", "authorized"),
            (2, "2026-01-09 09:00", "authorized"),
            (2, "2026-01-09 09:01", "authorized"),
            (3, "2026-01-10 10:00", "failed"),
            (3, "2026-01-10 10:00", "authorized"),
            (4, "2026-02-01 11:00", "authorized"),
            (4, "2026-02-01 11:30", "failed"),
            (9, "2026-02-03 12:00", "authorized"),
        ],
    )


@pytest.fixture(scope="module")
def rates(frame):
    return frame(
        RATES_SCHEMA, [("2026-01-09", "GBP", "1.151234"), ("2026-01-09", "EUR", "9")]
    )


def test_deduplicated_payments_can_be_compared_with_except_all(payments):
    deduplicated = authorization.unique_payments(payments.union(payments))
    assert (
        deduplicated.exceptAll(payments).count()
        == payments.exceptAll(deduplicated).count()
        == 0
    )


def test_final_status_uses_latest_notification_and_prefers_authorized_on_tie(notices):
    statuses = authorization.final_status(notices).select(
        "transaction_id", "is_authorized"
    )
    assert_rows(statuses, [(1, True), (2, True), (3, True), (4, False), (9, True)])


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_conversion_is_exact_and_uses_only_same_day_rates(
    payments, rates, max_broadcast
):
    converted = convert_currency(
        payments, validate_rates(rates, max_broadcast=max_broadcast)
    )
    amounts = dict(collect_rows(converted.select("transaction_id", "base_amount")))
    assert amounts == {1: Decimal("46.04936"), 2: 25, 3: None, 4: 300, 5: 7}


def test_rate_validation_removes_duplicates_and_rejects_conflicts(frame, rates):
    assert validate_rates(rates.union(rates)).count() == 2
    with pytest.raises(ConflictingRatesError, match="GBP on 2026-01-09"):
        validate_rates(rates.union(frame(RATES_SCHEMA, [("2026-01-09", "GBP", "1.2")])))


def test_monthly_summary_counts_payments_without_notifications_as_attempts(
    payments, notices, rates
):
    converted = convert_currency(payments, validate_rates(rates))
    assert_rows(
        authorization.authorization_summary(converted, notices),
        [("bakery", JAN, 3, 3, 1.0, 71.04936), ("bakery", FEB, 2, 0, 0.0, 0)],
    )


def test_fanout_audit_reports_duplicate_and_reversed_authorizations(payments, notices):
    assert_rows(
        authorization.fanout_audit(payments, notices),
        [("bakery", JAN, 125, 150, 25), ("bakery", FEB, 0, 300, 300)],
    )


@pytest.fixture(scope="module")
def monthly(frame):
    scale_factor = 10**15
    return frame(
        "merchant_id string, month date, attempted_transactions bigint, "
        "authorized_transactions bigint",
        [
            ("six", JAN, 100, 90),
            ("six", FEB, 100, 84),
            ("five", JAN, 100 * scale_factor, 90 * scale_factor),
            ("five", FEB, 100 * scale_factor, 85 * scale_factor),
            ("paused", JAN, 2, 2),
            ("paused", MAR, 2, 1),
        ],
    )


@pytest.mark.parametrize(
    "options, drops",
    [
        ({}, [("six", -6.0), ("paused", -50.0)]),
        ({"adjacent_only": True}, [("six", -6.0)]),
        ({"threshold_pp": 4.9}, [("six", -6.0), ("five", -5.0), ("paused", -50.0)]),
    ],
)
def test_rate_drop_threshold_is_exclusive(monthly, options, drops):
    changes = authorization.compute_rate_changes(monthly, **options).filter("is_drop")
    assert_rows(changes.select("merchant_id", "authorization_rate_change_pp"), drops)


@pytest.fixture(scope="module")
def settled(frame):
    return frame(
        "transaction_id int, merchant_id int, created_at timestamp_ntz, amount decimal(18,2), "
        "status string",
        [
            (1, 1, "2025-12-30 10:00", 10, "authorized"),
            (1, 1, "2025-12-30 10:00", 10, "authorized"),
            (2, 1, "2025-12-30 23:59", 5, "authorized"),
            (3, 1, "2026-01-01 00:00", 6, "authorized"),
            (4, 1, "2026-01-02 12:00", 99, "chargeback"),
            (5, 2, "2025-06-01 12:00", 500, "authorized"),
            (6, 2, "2025-06-01 13:00", 1, "refunded"),
            *[
                (transaction_id, 3, "2025-06-01 12:00", 8, "declined")
                for transaction_id in (7, 8, 9)
            ],
        ],
    )


@pytest.fixture(scope="module")
def totals(frame, settled):
    merchant_rows = [
        (1, "many sales", "SE"),
        (2, "large sale", "SE"),
        (4, "no sales", "PL"),
    ]
    schema = "merchant_id int, merchant_name string, country string"
    return merchants.status_totals(settled, frame(schema, merchant_rows))


def test_totals_are_sorted_descending_and_include_unknown_merchants(totals):
    assert collect_rows(merchants.authorized_totals(totals)) == [
        (2, "large sale", 1, 500),
        (1, "many sales", 3, 21),
        (3, None, 0, 0),
    ]


def test_reversals_are_a_percentage_of_authorized_payments(totals):
    assert_rows(
        merchants.status_rates(totals),
        [(1, 4, 75.0, 33.33, 0.0), (3, 3, 0.0, None, None)],
    )


@pytest.mark.parametrize(
    "measure, leader", [("amount", (2, "SE", 500)), ("count", (1, "SE", 3))]
)
def test_top_merchants_are_ranked_by_selected_measure(totals, measure, leader):
    actual = merchants.top_merchants(totals, measure=measure).drop("rnk")
    assert_rows(actual, [leader, (3, None, 0)])


def test_daily_change_is_null_only_on_first_day_of_range(settled):
    series = merchants.daily_volume(settled, day("2025-12-31"), day("2026-01-02"))
    assert_rows(
        series.filter("merchant_id = 1").drop("merchant_id"),
        [(day("2025-12-31"), 0, None), (JAN, 6, 6), (day("2026-01-02"), 0, -6)],
    )


def test_ytd_total_resets_at_year_boundary_but_moving_average_does_not(settled):
    assert_rows(
        merchants.daily_trend(settled, window=3)
        .filter("merchant_id = 1")
        .drop("merchant_id"),
        [
            (day("2025-12-30"), 15, None, 15.0, 15),
            (day("2025-12-31"), 0, -15, 7.5, 15),
            (JAN, 6, 6, 7.0, 6),
            (day("2026-01-02"), 0, -6, 2.0, 6),
        ],
    )
