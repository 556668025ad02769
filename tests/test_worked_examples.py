"""Test jobs against hand-calculated results for a small synthetic business dataset."""

import pytest

from growthlens import cli
from growthlens.jobs.catalog import discover_jobs
from growthlens.operators.churn import trial_conversion
from growthlens.operators.revenue import mrr_change
from tests.awkward import write_tables
from tests.support import assert_rows, at, day, precompute_in_threads

JAN, FEB = day("2026-01-01"), day("2026-02-01")

# Columns: id, user, account, event time, type, file, arrival time. Event 2 is duplicated.
EVENTS = [
    (1, 1, 1, "2026-01-30 10:00", "view_product", None, "2026-01-30 10:00"),
    (2, 1, 1, "2026-01-30 10:10", "add_to_cart", None, "2026-01-30 10:10"),
    (2, 1, 1, "2026-01-30 10:10", "add_to_cart", None, "2026-01-30 10:10"),
    (3, 1, 1, "2026-01-30 10:40", "purchase", None, "2026-01-30 10:40"),
    (4, 1, 1, "2026-02-01 09:00", "file_created", "a", "2026-02-03 09:00"),
    (5, 2, 2, "2026-01-30 10:40", "view_product", None, "2026-01-30 10:40"),
    (6, 2, 2, "2026-01-30 10:40", "add_to_cart", None, "2026-01-30 10:40"),
    (7, 2, 2, "2026-01-31 08:00", "file_shared", "a", "2026-01-31 08:00"),
    (8, 9, 7, "2026-02-01 12:00", "file_created", "b", "2026-02-01 12:00"),
]
# Columns: id, merchant, payer, time, amount, currency, method, status. Payment 1 is duplicated.
PAYMENTS = [
    (1, 1, 1, "2026-01-01 10:00", 100, "USD", "card", "authorized"),
    (1, 1, 1, "2026-01-01 10:00", 100, "USD", "card", "authorized"),
    (2, 1, 2, "2026-01-31 10:00", 10, "USD", "card", "chargeback"),
    (3, 1, 1, "2026-02-01 10:00", 30, "EUR", "card", "authorized"),
    (4, 1, 3, "2026-02-02 10:00", 40, "EUR", "debit", "chargeback"),
    (5, 8, 1, "2026-02-02 10:00", 70, "ISK", "debit", "declined"),
]
# The failure event for payment 2 is redelivered one day later.
NOTIFICATIONS = [
    (1, "2026-01-01 10:00", "authorized", None, "2026-01-01 10:00"),
    (2, "2026-01-31 10:00", "failed", "funds", "2026-01-31 10:00"),
    (2, "2026-01-31 10:00", "failed", "funds", "2026-02-01 10:00"),
    (2, "2026-01-31 10:45", "authorized", None, "2026-01-31 10:45"),
    (3, "2026-02-01 10:00", "authorized", None, "2026-02-01 10:00"),
    (4, "2026-02-02 10:00", "failed", "fraud", "2026-02-02 10:00"),
    (6, "2026-02-02 10:30", "pending", None, "2026-02-02 10:30"),
]
TABLES = {
    "user_events": EVENTS,
    "app_users": [(1, "2026-01-28", None, "DE"), (2, "2026-01-29", None, "DE")],
    "accounts": [
        (1, "A", "north", None),
        (2, "B", "north", None),
        (3, "C", "south", None),
    ],
    "subscriptions": [
        (1, 1, "team", 4, 100, "2026-01-30", None),
        (2, 2, "trial", 1, 0, "2026-01-30", "2026-01-30"),
        (3, 2, "solo", 1, 30, "2026-02-01", None),
    ],
    "merchants": [(1, "M", "FR", None, None)],
    "payments": PAYMENTS,
    "payment_events": NOTIFICATIONS,
    "fx_rates": [("2025-12-31", "USD", 0.8), ("2026-01-01", "USD", 0.9)],
    "purchases": [(1, "2026-01-01", 5)] * 2
    + [
        (1, "2026-01-11", 5),
        (2, "2026-01-02", 5),
        (2, "2026-02-01", 5),
        (3, "2026-01-03", 5),
    ],
    "supplier_orders": [
        (1, "P", "2026-01-01", 5, "2026-01-03", 7),
        (1, "P", "2026-01-01", 3, "2026-01-13", 0),
        (1, "P", "2026-01-01", 1, None, None),
        (2, "P", "2026-01-01", 9, None, None),
        (3, "P", "2026-01-01", 7, None, None),
    ],
    "inventory": [
        ("S", "2026-01-01", 8),
        ("S", "2026-01-05", 0),
        ("S", "2026-01-15", 7),
    ],
}

EXPECTED = {
    "active_days_histogram": [(JAN, 1, 1, 1.0), (JAN, 2, 1, 0.5), (FEB, 1, 2, 1.0)],
    "active_mrr_by_region": [("north", 130.0), ("south", None)],
    "authorization_drop_drivers": [
        (1, FEB, "card", 1, 0, 2, 0, 0.0, 0.0),
        (1, FEB, "debit", 1, 1, 0, 0, 50.0, 0.0),
    ],
    "chargeback_watchlist": [(1, JAN, FEB, 2, 2, 2, 100.0)],
    "collaboration_groups": [(1, 1, 2, 1, 1), (2, 1, 2, 1, 1), (9, 9, 1, 1, 0)],
    "daily_mrr_by_region": [
        ("north", day("2026-01-30"), 2, 100.0),
        ("north", day("2026-01-31"), 1, 100.0),
        ("north", FEB, 2, 130.0),
    ],
    "feature_adoption": [
        (JAN, "view_product", 2, 2, 1.0),
        (JAN, "add_to_cart", 2, 2, 1.0),
        (JAN, "purchase", 1, 1, 0.5),
        (JAN, "file_shared", 1, 1, 0.5),
        (FEB, "file_created", 2, 2, 1.0),
    ],
    "funnel_conversion_times": [("DE", 2, 2, 1, 5.0, 30.0)],
    "inventory_cover_report": [("S", 8, 7, 4, 10, 7, 2.0, 3.5, 20.0)],
    "late_arrival_profile": [
        ("user_events", 0, 8, 8 / 9),
        ("user_events", 2, 1, 1.0),
        ("payment_events", 0, 6, 6 / 7),
        ("payment_events", 1, 1, 1.0),
    ],
    "merchant_customer_cohorts": [
        (1, JAN, 0, 1, 1, 90.0, 90.0),
        (1, JAN, 1, 1, 1, 30.0, 120.0),
    ],
    "mrr_mom_change": [
        ("north", JAN, 100.0, None, None),
        ("north", FEB, 30.0, 100.0, -70.0),
    ],
    "payment_retry_recovery": [
        ("card", "funds", 1, 1, 1.0, 45.0),
        ("debit", "fraud", 1, 0, 0.0, None),
    ],
    "peak_concurrent_sessions": [
        (day("2026-01-30"), 2, 2, at("2026-01-30 10:40")),
        (day("2026-01-31"), 1, 1, at("2026-01-31 08:00")),
        (FEB, 2, 1, at("2026-02-01 09:00")),
    ],
    "regional_mrr_report": [
        ("north", 130.0, 1, 100.0, 2, 30.0),
        ("south", *[None] * 5),
    ],
    "repeat_purchase_timing": [(JAN, 3, 2, 20.0, 28.0)],
    "retention_by_activation": [
        (JAN, True, 0, 1, 1, 1.0),
        (JAN, True, 1, 1, 1, 1.0),
        (JAN, False, 0, 1, 1, 1.0),
        (JAN, False, 1, 1, 0, 0.0),
    ],
    "seat_utilization": [
        (1, JAN, 4, 100.0, 1, 0.25),
        (1, FEB, 4, 100.0, 1, 0.25),
        (2, FEB, 1, 30.0, 0, 0.0),
    ],
    "settlement_reconciliation": [
        (4, "settled_without_authorization", 1, "chargeback", at("2026-02-02 10:00")),
        (5, "no_events", 8, "declined", None),
        (6, "no_payment", None, None, at("2026-02-02 10:30")),
    ],
    "source_quality_audit": [
        *[
            (table, rule, row_count, int(rule in violated_rules))
            for table, row_count, violated_rules in [
                ("user_events", 9, {"repeated_row", "unknown_reference"}),
                ("payments", 6, {"repeated_row", "unknown_reference"}),
                ("payment_events", 7, {"unknown_reference"}),
                ("subscriptions", 3, set()),
            ]
            for rule in ("repeated_row", "missing_value", "unknown_reference")
        ],
        ("subscriptions", "reversed_interval", 3, 0),
    ],
    "session_transitions": [
        ("view_product", "add_to_cart", 2, 1.0),
        ("add_to_cart", "purchase", 1, 1.0),
    ],
    "supplier_scorecard": [
        (1, 3, 1, 9.0, 0.5, 7.0, 11.0),
        (2, 1, 1, 9.0, None, None, None),
        (3, 1, 1, 7.0, None, None, None),
    ],
    "top_accounts_by_mrr": [("north", 1, 100.0), ("north", 2, 30.0)],
    "trial_conversion": [(JAN, 1, 1, 1.0, 2.0)],
    "unconverted_volume": [
        (JAN, "USD", 1, 10.0, 1, 9.0, 30),
        (FEB, "ISK", 1, 70.0, 0, 0.0, None),
    ],
    "unpaid_usage_audit": [
        (1, JAN, "paid", 3, 1, 1),
        (1, FEB, "paid", 1, 1, 1),
        (2, JAN, "free", 2, 1, 1),
        (2, JAN, "lapsed", 1, 1, 1),
        (7, FEB, "unsubscribed", 1, 1, 1),
    ],
}

# Jobs with options or large outputs, mapped to (options, subset selector, expected rows).
EXPECTED_SUBSETS = {
    "authorization_cube": (
        {},
        lambda result: result.filter("grouped_by IN ('', 'country')"),
        [
            (None, None, None, "", 5, 3, 0.6),
            (None, None, "FR", "country", 4, 3, 0.75),
            (None, None, None, "country", 1, 0, 0.0),
        ],
    ),
    "engagement_segments": (
        {},
        lambda result: result.drop("segment"),
        [(1, 2, 1, 0, 1), (2, 2, 1, 1, 0), (9, 1, 1, 0, 0)],
    ),
    "payment_status_history": (
        {},
        lambda result: result.filter("transaction_id = 2"),
        [
            (2, 1, "failed", at("2026-01-31 10:00"), at("2026-01-31 10:45")),
            (2, 2, "authorized", at("2026-01-31 10:45"), None),
        ],
    ),
    "stream_gateway_health": (
        {},
        lambda result: result.filter("hour(window_start) = 0").drop("window_end"),
        [
            (at("2026-01-01"), 1, 1, 0, 0.0),
            (at("2026-01-31"), 2, 1, 1, 0.5),
            (at("2026-02-01"), 1, 1, 0, 0.0),
            (at("2026-02-02"), 2, 0, 1, 1.0),
        ],
    ),
    "daily_volume_change": (
        {"merchant_id": 1, "first": day("2026-01-31"), "last": FEB},
        lambda result: result,
        [(1, day("2026-01-31"), 0.0, None), (1, FEB, 30.0, 30.0)],
    ),
    "funnel_sequential": (
        {"strict": True},
        lambda result: result,
        [(2, 1, 1, 0.5, 1.0, 0.5)],
    ),
    "rolling_average": (
        {"frame": "rows"},
        lambda result: result.select("rolling_7d_avg"),
        [(8.0,), (4.0,), (5.0,)],
    ),
    "top_n_with_ties": (
        {"n": 2, "ties": "rank"},
        lambda result: result.select("supplier_id"),
        [(1,), (2,)],
    ),
}


@pytest.fixture(scope="module")
def business(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("business"), TABLES)


@pytest.fixture(scope="module")
def comparisons(request, spark, business):
    def assert_job_output(name: str) -> None:
        options, select_subset, expected = EXPECTED_SUBSETS.get(name) or (
            {},
            lambda result: result,
            EXPECTED[name],
        )
        assert_rows(
            select_subset(discover_jobs()[name](spark, business, **options)), expected
        )

    yield from precompute_in_threads(request, assert_job_output)


@pytest.mark.parametrize("name", [*EXPECTED, *EXPECTED_SUBSETS])
def test_job_output_matches_expected_rows(comparisons, name):
    comparisons(name)


def test_cli_forwards_flags_and_rejects_invalid_choices(
    spark, business, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    cli.main(["funnel_sequential", business, "--strict"])
    assert "|2|1|1|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit):
        cli.main(["top_n_with_ties", business, "--ties", "none"])


def test_operators_accept_custom_column_names(frame):
    accounts = frame("customer_id int, region string", [(1, "north")])
    subscriptions = frame(
        "customer_id int, mrr int, started_date date, churned_date date, end_date string",
        [
            (1, 5, "2026-01-09", None, "unrelated"),
            (1, 7, "2026-01-09", "2026-03-01", None),
        ],
    )
    column_mapping = {
        "account_id": "customer_id",
        "start_date": "started_date",
        "end_date": "churned_date",
    }
    result = mrr_change(accounts, subscriptions, "region", columns=column_mapping)
    assert_rows(result, [("north", JAN, 5, None, None)])


def test_trial_conversion_has_no_time_limit(frame):
    subscriptions = frame(
        "id int, paid boolean, start_date date, end_date date",
        [(1, False, "2026-01-01", "2026-01-14"), (1, True, "2026-03-03", None)],
    )
    assert_rows(
        trial_conversion(
            subscriptions, ~subscriptions.paid, subscriptions.paid, entity="id"
        ),
        [(JAN, 1, 1, 1, 61)],
    )
