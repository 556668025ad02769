from datetime import date

import pytest

from growthlens.operators import churn, intervals, revenue
from tests.support import assert_rows, day

TERMS_SCHEMA = "customer string, start_date date, end_date date"
PRICED_TERMS_SCHEMA = "subscription_id int, account_id int, mrr decimal(10,2), start_date date, end_date date"
JAN, FEB, MAR, APR, MAY = (date(2026, month, 1) for month in range(1, 6))


def test_customers_are_active_in_every_month_a_term_overlaps(frame):
    terms_df = frame(
        TERMS_SCHEMA,
        [
            ("A", "2026-01-15", "2026-03-10"),
            ("B", "2026-02-01", None),
            ("C", "2026-03-20", "2026-04-15"),
        ],
    )
    assert_rows(
        churn.interval_movement(terms_df, JAN, MAY, entity="customer"),
        [
            (JAN, 1, 1, 0, 1),
            (FEB, 2, 1, 0, 1),
            (MAR, 3, 1, 1, 0),
            (APR, 2, 0, 1, -1),
            (MAY, 1, 0, 0, 0),
        ],
    )


def test_calendar_table_determines_reported_months(frame):
    terms_df = frame(TERMS_SCHEMA, [("A", "2026-02-10", "2026-04-01")])
    calendar_df = frame(
        "day date", [("2026-01-03",), ("2026-01-04",), ("2026-04-30",), (None,)]
    )
    movement_df = churn.calendar_movement(
        terms_df, calendar_df, day="day", entity="customer"
    )
    assert_rows(movement_df, [(JAN, 0, 0, 0, 0), (APR, 1, 0, 1, -1)])


def test_back_to_back_renewal_is_not_churn(frame):
    terms_df = frame(
        TERMS_SCHEMA, [("A", "2026-01-01", "2026-01-31"), ("A", "2026-02-01", None)]
    )
    churn_df = churn.interval_churn(terms_df, last=MAR, entity="customer")
    assert_rows(churn_df, [(JAN, 1, 0, None), (FEB, 1, 0, 0.0), (MAR, 1, 0, 0.0)])


def test_first_month_churn_uses_month_before_reporting_range(frame):
    terms_df = frame(
        TERMS_SCHEMA, [("A", "2025-06-01", "2026-01-02"), ("B", "2025-01-01", None)]
    )
    assert_rows(
        churn.interval_churn(terms_df, FEB, FEB, entity="customer"), [(FEB, 1, 1, 0.5)]
    )


def test_boundary_churn_compares_first_and_last_day_of_month(frame):
    terms_df = frame(
        TERMS_SCHEMA,
        [
            ("A", "2026-01-01", "2026-03-15"),
            ("B", "2026-01-01", None),
            ("C", "2026-02-10", "2026-04-20"),
        ],
    )
    churn_df = churn.boundary_churn(terms_df, JAN, MAY, entity="customer").drop(
        "churn_rate"
    )
    assert_rows(
        churn_df, [(JAN, 2, 0), (FEB, 2, 0), (MAR, 3, 1), (APR, 2, 1), (MAY, 1, 0)]
    )


def test_consecutive_retention_does_not_resume_after_inactive_month(frame):
    terms_df = frame(
        TERMS_SCHEMA, [("A", "2026-01-01", "2026-01-30"), ("A", "2026-03-01", None)]
    )
    assert_rows(
        churn.consecutive_retention(terms_df, entity="customer"), [(JAN, 1, 0, 0, 0)]
    )


def test_expand_intervals_clamps_periods_but_not_age(frame):
    terms_df = frame(
        TERMS_SCHEMA, [("A", "2025-11-30", None), ("B", "2026-02-02", "2026-02-01")]
    )
    expanded_df = intervals.expand_intervals(terms_df, JAN, FEB).select(
        "customer", "period", "age"
    )
    assert_rows(expanded_df, [("A", JAN, 2), ("A", FEB, 3)])


def test_coverage_spells_merge_nested_and_adjacent_terms_but_split_on_gaps(frame):
    terms_df = frame(
        TERMS_SCHEMA,
        [
            ("A", "2026-01-01", "2026-01-20"),
            ("A", "2026-01-02", "2026-01-03"),
            ("A", "2026-01-21", "2026-01-30"),
            ("A", "2026-02-01", None),
            ("A", "2026-05-01", "2026-05-02"),
            ("B", "2026-01-01", "9999-12-31"),
        ],
    )
    assert_rows(
        intervals.coverage_spells(terms_df, entity="customer"),
        [
            ("A", 1, JAN, day("2026-01-30"), 3, None),
            ("A", 2, FEB, None, 2, 1),
            ("B", 1, JAN, day("9999-12-31"), 1, None),
        ],
    )


def test_survival_curve_right_censors_active_terms(frame):
    terms_df = frame(
        TERMS_SCHEMA,
        [
            ("A", "2026-01-01", "2026-01-31"),
            ("B", "2026-01-01", "2026-03-15"),
            ("C", "2026-01-01", "2026-03-16"),
            ("D", "2026-03-01", None),
            ("E", "2026-03-16", None),
        ],
    )
    curve_df = churn.survival_curve(terms_df, cutoff=day("2026-03-15"))
    assert_rows(curve_df, [(0, 4, 1, 0.75), (1, 2, 0, 0.75), (2, 2, 1, 0.375)])


def test_overlapping_terms_count_once_but_both_contribute_mrr(frame):
    terms_df = frame(
        PRICED_TERMS_SCHEMA,
        [(1, 1, 10, FEB, None), (1, 1, 5, FEB, FEB), (2, None, 1, FEB, None)],
    )
    assert_rows(
        revenue.monthly_mrr(terms_df, JAN, MAR),
        [(JAN, 0, 0, 0), (FEB, 1, 2, 16), (MAR, 1, 2, 11)],
    )


@pytest.mark.parametrize("include_empty", [False, True])
def test_nrr_curve_drops_to_zero_and_optionally_includes_empty_cohorts(
    frame, include_empty
):
    terms_df = frame(
        PRICED_TERMS_SCHEMA, [(1, 1, 30, JAN, JAN), (2, 2, 99, "2025-12-31", None)]
    )
    cohort_rows = [(JAN, 0, 30, 30, 1.0), (JAN, 1, 0, 30, 0.0)]
    empty_cohort_rows = [(FEB, 0, 0, None, None)] if include_empty else []
    assert_rows(
        revenue.nrr_curve(terms_df, JAN, FEB, include_empty),
        cohort_rows + empty_cohort_rows,
    )


def test_mrr_bridge_classifies_every_movement_type(frame):
    terms_df = frame(
        PRICED_TERMS_SCHEMA,
        [
            (1, 1, 10, "2026-01-10", "2026-04-29"),
            (2, 1, 4, "2026-02-28", "2026-02-28"),
            (3, 1, 7, "2026-05-31", None),
        ],
    )
    assert_rows(
        revenue.mrr_bridge(terms_df),
        [
            (JAN, 0, 10, 0, 0, 0, 0, 10),
            (FEB, 10, 0, 0, 4, 0, 0, 14),
            (MAR, 14, 0, 0, 0, 4, 0, 10),
            (APR, 10, 0, 0, 0, 0, 10, 0),
            (MAY, 0, 0, 7, 0, 0, 0, 7),
        ],
    )


def test_expansion_increases_net_but_not_gross_retention(frame):
    terms_df = frame(
        PRICED_TERMS_SCHEMA,
        [(1, 1, 10, JAN, None), (2, 1, 20, FEB, None), (3, 2, 10, JAN, "2026-01-31")],
    )
    accounts_df = frame("account_id int, segment string", [(1, None)])
    result_df = revenue.trailing_nrr(terms_df, accounts_df, "segment", months=1)
    assert_rows(result_df, [(None, FEB, 2, 20, 30, 1.5, 0.5)])
