import pytest

from growthlens.operators import cohorts, retention
from tests.support import assert_rows, day

BUYER_COLUMNS = {"entity": "customer", "time": "bought"}
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
VISITS_SCHEMA = "user_id string, event_time date"


@pytest.fixture(scope="module")
def purchases(frame):
    """Purchases by one customer: one in January, two in February, none in March, one in April."""
    return frame(
        "customer string, bought date, revenue decimal(18,2)",
        [
            ("A", "2024-01-05", 100),
            ("A", "2024-02-10", 50),
            ("A", "2024-02-20", 30),
            ("A", "2024-04-02", 20),
        ],
    )


def test_sparse_retention_omits_inactive_months(purchases):
    actual = retention.cohort_retention(purchases, **BUYER_COLUMNS)
    assert_rows(actual, [(JANUARY, age, 1, 1, 1.0) for age in (0, 1, 3)])


def test_dense_retention_zero_fills_up_to_horizon(purchases):
    actual = retention.cohort_retention(
        purchases, dense=True, horizon=day("2024-05-31"), **BUYER_COLUMNS
    )
    assert_rows(actual.select("age", "retained"), enumerate([1, 1, 0, 1, 0]))


def test_sparse_retention_stops_at_horizon(purchases):
    actual = retention.cohort_retention(
        purchases, horizon=day("2024-03-01"), **BUYER_COLUMNS
    )
    assert_rows(actual.select("age"), [(0,), (1,)])


def test_cohort_filter_does_not_reassign_existing_customers(purchases):
    assert_rows(
        retention.cohort_retention(
            purchases, cohorts=(FEBRUARY, FEBRUARY), **BUYER_COLUMNS
        ),
        [],
    )


def test_dense_ltv_forward_fills_inactive_months(purchases):
    curve = cohorts.ltv_curve(purchases, amount="revenue", **BUYER_COLUMNS)
    assert_rows(curve.drop("cohort"), enumerate([100.0, 180.0, 180.0, 200.0]))


def test_sparse_ltv_omits_inactive_months(purchases):
    curve = cohorts.ltv_curve(purchases, amount="revenue", dense=False, **BUYER_COLUMNS)
    assert_rows(curve.drop("cohort"), [(0, 100.0), (1, 180.0), (3, 200.0)])


def test_revenue_retention_uses_first_month_as_baseline(purchases):
    actual = cohorts.revenue_retention(purchases, amount="revenue", **BUYER_COLUMNS)
    assert_rows(
        actual.drop("cohort"),
        [(0, 100, 100, 1.0), (1, 80, 100, 0.8), (3, 20, 100, 0.2)],
    )


def test_cohort_grid_stops_at_horizon(purchases):
    grid = cohorts.cohort_grid(purchases, horizon=day("2024-02-15"), **BUYER_COLUMNS)
    assert_rows(grid, [(JANUARY, JANUARY, 0), (JANUARY, FEBRUARY, 1)])
    assert_rows(
        cohorts.cohort_grid(purchases, horizon=day("2023-12-31"), **BUYER_COLUMNS), []
    )


def test_week_two_retention_does_not_require_week_one_activity(frame):
    visits = frame(VISITS_SCHEMA, [("A", "2024-01-07"), ("A", "2024-01-15")])
    assert_rows(
        retention.retention_wide(visits, periods=2), [(JANUARY, 1, 0, 1, 0.0, 1.0)]
    )


@pytest.mark.parametrize("drop_last", [False, True])
def test_period_retention_is_reported_in_the_earlier_month(frame, drop_last):
    users_by_month = {JANUARY: "ABC", FEBRUARY: "ACD"}
    visits = frame(
        VISITS_SCHEMA,
        [(user, month) for month, users in users_by_month.items() for user in users],
    )
    expected = [(JANUARY, 3, 2, 1, 2 / 3, 1 / 3), (FEBRUARY, 3, 0, 3, 0.0, 1.0)]
    actual = retention.period_retention(visits, drop_last=drop_last)
    assert_rows(actual, expected[:1] if drop_last else expected)


def test_lifecycle_distinguishes_returning_from_resurrected_users(purchases):
    assert_rows(
        retention.user_lifecycle(purchases, **BUYER_COLUMNS),
        [(JANUARY, 1, 0, 0), (FEBRUARY, 0, 1, 0), (day("2024-04-01"), 0, 0, 1)],
    )


def test_window_retention_uses_calendar_days_and_includes_inactive_users(frame):
    users = frame(
        "user_id string, signup_date date", [(user, JANUARY) for user in "ABCDE"]
    )
    events = frame(
        "user_id string, event_time timestamp_ntz",
        [
            ("A", "2024-01-01 12:00"),
            ("B", "2024-01-08 23:59"),
            ("C", "2024-01-09 00:00"),
            ("D", "2023-12-31 23:59"),
        ],
    )
    actual = retention.window_retention(
        users, events, {"later": (1, 7), "at_all": (0, 7)}
    )
    assert_rows(actual, [(JANUARY, 5, 1, 2)])


def test_power_law_fit_recovers_known_parameters(frame):
    points = [(JANUARY, age, 0.4 * age**-0.5) for age in (1, 2, 5)]
    ignored_points = [
        (JANUARY, 0, 1.0),
        (JANUARY, 3, 0.0),
        (FEBRUARY, 1, 0.3),
        (FEBRUARY, 2, 0.2),
    ]
    observed = frame(
        "cohort date, age int, retention_rate double", points + ignored_points
    )
    assert_rows(retention.fit_power_law(observed), [(JANUARY, 3, 0.4, -0.5)])
