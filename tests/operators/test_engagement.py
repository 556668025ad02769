import pytest

from growthlens.operators import engagement
from growthlens.operators.activation import OnboardingWindow, activation
from tests.support import assert_rows, day

VISITS_SCHEMA = "user_id int, event_time timestamp_ntz"


@pytest.fixture(scope="module")
def four_days(frame):
    return frame(
        VISITS_SCHEMA,
        [
            (1, "2026-07-01 10:00"),
            (1, "2026-07-01 11:00"),
            (2, "2026-07-01 12:00"),
            (1, "2026-07-03 09:00"),
            (3, "2026-07-03 15:00"),
            (2, "2026-07-04 14:00"),
        ],
    )


def test_inactive_day_counts_as_zero_in_moving_average(four_days):
    assert_rows(
        engagement.daily_active_users(four_days),
        [
            (day("2026-07-01"), 2, 2.0),
            (day("2026-07-02"), 0, 1.0),
            (day("2026-07-03"), 2, 4 / 3),
            (day("2026-07-04"), 1, 1.25),
        ],
    )


def test_rolling_windows_count_distinct_users(four_days):
    assert_rows(
        engagement.rolling_active_users(four_days, windows=(2, 3)),
        [
            (day("2026-07-01"), 2, 2),
            (day("2026-07-02"), 2, 2),
            (day("2026-07-03"), 2, 3),
            (day("2026-07-04"), 3, 3),
        ],
    )


def test_stickiness_assigns_week_to_month_of_its_monday(frame):
    visits = frame(VISITS_SCHEMA, [(1, "2025-03-31 08:00"), (2, "2025-04-06 23:59")])
    march = day("2025-03-01")
    april = day("2025-04-01")
    assert_rows(engagement.stickiness(visits, march, march), [(march, 1.0, 2.0, 0.5)])
    assert_rows(engagement.stickiness(visits, april, april), [(april, 1.0, None, None)])


def test_longest_streak_breaks_ties_by_earliest_start(frame):
    visits = frame(
        VISITS_SCHEMA,
        [(1, f"2024-02-{day_of_month:02}") for day_of_month in (1, 3, 4, 9, 10)],
    )
    assert_rows(
        engagement.activity_streaks(visits), [(1, 5, 3, 2, day("2024-02-03"), 4)]
    )


@pytest.mark.parametrize("whole_days, created", [(False, 2), (True, 3)])
def test_onboarding_window_closes_at_start_or_end_of_last_day(
    frame, whole_days, created
):
    users = frame(
        "user_id int, signup_date date", [(user, "2026-01-01") for user in range(1, 6)]
    )
    events = frame(
        f"{VISITS_SCHEMA}, event_type string",
        [
            (1, "2026-01-01 00:00", "share"),
            (1, "2026-01-02 09:00", "create"),
            (2, "2026-01-08 00:00", "create"),
            (3, "2026-01-08 00:01", "create"),
            (4, "2025-12-31 23:59", "create"),
        ],
    )
    goals = {"created": ["create"], "both": ["create", "share"]}
    actual = activation(
        users, events, goals, OnboardingWindow(days=7, whole_days=whole_days)
    )
    assert_rows(actual, [(day("2026-01-01"), 5, created, 1)])
