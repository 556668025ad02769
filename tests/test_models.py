"""Test models for holdout accuracy, absence of data leakage, and determinism."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from growthlens.jobs.catalog import discover_jobs
from growthlens.models.authorization import predict_authorization
from growthlens.models.effect import estimate_first_action_effect
from growthlens.models.evaluation import evaluate_classifier
from growthlens.models.forecast import forecast_active_users
from growthlens.models.glm import fit_glm
from growthlens.models.lifetime_value import predict_revenue
from growthlens.models.segments import segment
from growthlens.sources.tables import SCHEMAS
from tests.support import assert_rows, query_tables, collect_rows, precompute_in_threads

# Per job, the columns that must not depend on data after its cutoff date.
SCORE_COLUMNS = {
    "authorization_prediction": ["transaction_id", "probability"],
    "churn_prediction": ["user_id", "churn_probability"],
    "dau_forecast": ["event_date", "forecast_users"],
    "ltv_prediction": ["customer_id", "predicted_revenue"],
}
MODELS = [*SCORE_COLUMNS, "engagement_segments", "sharing_effect_estimate"]

# Per-table filters that alter only the data after the cutoff dates, to detect leakage.
ALTERED_FUTURE_FILTERS = {
    "user_events": "event_time < DATE '2026-06-01' OR event_type = 'login'",
    "purchases": "order_date < DATE '2026-01-01' OR revenue > 100",
    "payment_events": """event_type = 'failed' OR transaction_id IN (
        SELECT transaction_id FROM payments WHERE created_at < DATE '2026-01-01')""",
}


def rewrite_tables(source: str, output_dir, filters: dict[str, str]) -> str:
    """Write a filtered copy of each table, sorted descending and split into three files."""
    for name in SCHEMAS:
        sql = (
            f"SELECT * FROM {name} WHERE {filters.get(name, 'true')} ORDER BY ALL DESC"
        )
        table = query_tables(source, sql)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(np.arange(part, len(table), 3))
            pq.write_table(rows, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir, tmp_path_factory) -> dict[str, str]:
    sample_dir = str(data_root / "sf0.1")
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
        "reordered": rewrite_tables(
            sample_dir, tmp_path_factory.mktemp("reordered"), {}
        ),
        "other_future": rewrite_tables(
            sample_dir, tmp_path_factory.mktemp("future"), ALTERED_FUTURE_FILTERS
        ),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders, tmp_path_factory):
    """Yield a function returning a job's result per dataset, with any quality metrics in attrs."""
    output_root = tmp_path_factory.mktemp("models")

    def run_job(name: str, tables: str) -> list[pd.DataFrame]:
        results = []
        for dataset in tables.split():
            out_dir = output_root / f"{name}-{tables.replace(' ', '-')}-{dataset}"
            options = {"out_dir": str(out_dir)} if name.endswith("_prediction") else {}
            result = (
                discover_jobs()[name](spark, folders[dataset], **options)
                .toArrow()
                .to_pandas()
            )
            if options:
                (result.attrs,) = pq.read_table(out_dir / "quality").to_pylist()
            results.append(result)
        return results

    yield from precompute_in_threads(request, run_job)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize("name, tables", [("churn_prediction", "sample other_future")])
def test_churn_auc_and_calibration_on_holdout_month(runs, folders, name, tables):
    scored, _ = runs(name, tables)
    sql = """
        SELECT user_id, max(event_time) < DATE '2026-06-01' FROM user_events
        WHERE user_id IS NOT NULL AND strftime(event_time, '%Y-%m') IN ('2026-05', '2026-06')
        GROUP BY user_id HAVING min(event_time) < DATE '2026-06-01'
    """
    labels_by_user = dict(collect_rows(query_tables(folders["sample"], sql)))
    assert sorted(scored.user_id) == sorted(labels_by_user)
    churned = scored.user_id.map(labels_by_user)
    assert auc(scored.churn_probability, churned) >= 0.75
    assert scored.churn_probability.mean() == pytest.approx(churned.mean(), abs=0.03)
    assert scored.attrs["auc"] == pytest.approx(auc(scored.churn_probability, churned))


@pytest.mark.parametrize(
    "name, tables", [("authorization_prediction", "sample other_future")]
)
def test_authorization_auc_and_calibration_on_holdout_payments(
    runs, folders, name, tables
):
    scored, _ = runs(name, tables)
    sql = """
        SELECT
            transaction_id,
            ifnull(max(event_time) = max(event_time) FILTER (event_type = 'authorized'), false)
        FROM payments LEFT JOIN payment_events USING (transaction_id)
        WHERE created_at >= DATE '2026-01-01' GROUP BY transaction_id
    """
    labels = zip(scored.transaction_id, scored.is_authorized)
    assert_rows(query_tables(folders["sample"], sql), labels)
    assert auc(scored.probability, scored.is_authorized) >= 0.68
    assert scored.probability.mean() == pytest.approx(
        scored.is_authorized.mean(), abs=0.02
    )
    assert scored.attrs["true_share"] == pytest.approx(scored.is_authorized.mean())


@pytest.mark.parametrize("name, tables", [("ltv_prediction", "sample other_future")])
def test_ltv_matches_total_revenue_and_identifies_top_customers(
    runs, folders, name, tables
):
    scored, _ = runs(name, tables)
    sql = """
        SELECT
            customer_id,
            ifnull(sum(revenue) FILTER (order_date < DATE '2026-01-01'), 0)::DOUBLE AS past,
            ifnull(sum(revenue) FILTER (order_date <= DATE '2026-06-30'), 0)::DOUBLE - past AS later
        FROM purchases WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(order_date) < DATE '2026-01-01'
    """
    joined = scored.merge(query_tables(folders["sample"], sql).to_pandas(), how="outer")
    assert np.allclose(joined.past_revenue, joined.past)
    assert joined.predicted_revenue.sum() == pytest.approx(joined.later.sum(), rel=0.1)
    top_share = (
        joined.nlargest(len(joined) // 5, "predicted_revenue").later.sum()
        / joined.later.sum()
    )
    assert top_share >= 0.7
    assert scored.attrs["top_fifth_share"] == pytest.approx(top_share, abs=1e-3)


@pytest.mark.parametrize("name, tables", [("dau_forecast", "sample other_future")])
def test_forecast_error_is_low_on_holdout_month(runs, name, tables):
    forecast, _ = runs(name, tables)
    assert sorted(forecast.event_date) == [date(2026, 6, day) for day in range(1, 31)]
    assert (
        forecast.actual_users - forecast.forecast_users
    ).abs().sum() <= 0.13 * forecast.actual_users.sum()


@pytest.mark.parametrize(
    "name, tables", [(name, "sample other_future") for name in SCORE_COLUMNS]
)
def test_scores_are_independent_of_future_data_and_row_order(runs, name, tables):
    baseline, altered = (
        sorted(map(tuple, result[SCORE_COLUMNS[name]].values))
        for result in runs(name, tables)
    )
    assert baseline == altered


@pytest.mark.parametrize("name, tables", [("engagement_segments", "sample reordered")])
def test_segments_are_compact_converged_and_deterministic(runs, name, tables):
    users, reordered = (
        result.sort_values("user_id", ignore_index=True)
        for result in runs(name, tables)
    )
    assert users.equals(reordered)
    features = np.log1p(users[["active_days", "files", "shares", "purchases"]])
    centroids = features.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[users.index, users.segment]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.25 * ((features - features.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize("name, tables", [(name, "awkward empty") for name in MODELS])
def test_models_handle_edge_case_and_empty_tables(runs, name, tables):
    edge_case_result, empty_result = runs(name, tables)
    assert len(edge_case_result) > 0
    assert len(empty_result) == (30 if name == "dau_forecast" else 0)
    if name in SCORE_COLUMNS:
        key_col, score_col = SCORE_COLUMNS[name]
        upper_bound = 1 if score_col.endswith("probability") else math.inf
        assert edge_case_result[key_col].is_unique
        assert all(
            0 <= value < upper_bound
            for value in [*edge_case_result[score_col], *empty_result[score_col]]
        )


def test_forecast_preserves_weekly_seasonality_despite_outage(frame):
    history_start = date(2026, 1, 5)
    cutoff = date(2026, 3, 2)
    days = [
        history_start + timedelta(offset)
        for offset in range((cutoff - history_start).days)
        if offset != 50
    ]
    visits = [
        (user, day) for day in days for user in range(4 if day.weekday() > 4 else 20)
    ]
    events = frame("user_id int, event_time date", visits)
    forecast = forecast_active_users(events, cutoff, cutoff + timedelta(6))
    assert_rows(
        forecast, [(cutoff + timedelta(n), 0, 4.0 if n > 4 else 20.0) for n in range(7)]
    )


@pytest.mark.parametrize("quitters", [0, 200])
def test_ltv_extrapolates_steady_high_volume_customer(frame, quitters):
    rng, start = Random(0), date(2023, 1, 1)
    high_volume_orders = [(0, start + timedelta(i // 30), 10) for i in range(30 * 1096)]
    low_volume_orders = [
        (i // 3 + 1, start + timedelta(rng.randrange(1096)), 10) for i in range(3000)
    ]
    churned_orders = [
        (-customer, start + timedelta(700 + customer - 5 * order), 10)
        for customer in range(1, quitters)
        for order in range(20)
    ]
    schema = "customer_id int, order_date date, revenue decimal(18,2)"
    scored = predict_revenue(
        frame(schema, high_volume_orders + low_volume_orders + churned_orders),
        date(2026, 1, 1),
    )
    predicted = scored.filter("customer_id = 0").first().predicted_revenue
    assert predicted == pytest.approx(30 * 181 * 10, rel=0.2)


@pytest.mark.parametrize("counts", [[3], [3, 3], [0, 0, 50], [2, 2, 50]])
def test_fewer_distinct_points_than_segments(frame, counts):
    profiles = frame("visits int, files int", [(count, count) for count in counts])
    segmented = segment(profiles, ["visits", "files"]).drop("files")
    assert_rows(segmented, [(count, int(count == 50)) for count in counts])


def estimate_sharing_effect(frame, extra_days: list[int]):
    """Estimate the overall sharing effect on synthetic data with selection bias.

    Heavy users share far more often. The true effect is activity on `extra_days` after sharing.
    """
    rng = Random(0)
    treatment_time = datetime(2026, 3, 15)
    events = [(0, treatment_time + timedelta(28), "login")]
    for user in range(1, 600):
        is_heavy = user % 2 == 0
        is_treated = rng.random() < (0.5 if is_heavy else 0.05)
        active_offsets = [
            *range(-56, 29, 4 if is_heavy else 14),
            *extra_days * is_treated,
        ]
        events += [
            (user, treatment_time + timedelta(offset), "login")
            for offset in active_offsets
        ]
        events += [(user, treatment_time, "share")] * is_treated
    users = frame(
        "user_id int, signup_date date", [(user, "2020-01-01") for user in range(600)]
    )
    events_df = frame(
        "user_id int, event_time timestamp_ntz, event_type string", events
    )
    return (
        estimate_first_action_effect(events_df, users, "share")
        .filter("tenure = 'all'")
        .first()
    )


@pytest.mark.parametrize("extra_days", [[], [5, 15, 23]])
def test_matching_removes_selection_bias_and_recovers_persistent_effect(
    frame, extra_days
):
    overall = estimate_sharing_effect(frame, extra_days)
    true_effect = len(extra_days)
    assert overall.naive_difference > true_effect + 0.5
    assert overall.effect == pytest.approx(true_effect, abs=0.25)
    assert overall.active_days_before == pytest.approx(
        overall.comparison_days_before, abs=0.1
    )


def test_short_lived_effect_is_detected_but_underestimated(frame):
    overall = estimate_sharing_effect(frame, extra_days=[1, 3, 5])
    assert 0 < overall.effect_low < overall.effect < 3


def test_effect_ignores_clock_skew_and_widens_interval_for_small_samples(frame):
    start = datetime(2026, 3, 1)
    visits = [(user, 0, "share" if user < 3 else "login") for user in range(9)]
    visits += [
        (0, 0, "login"),
        (1, 0, "login"),
        (2, 0, "login"),
        (0, 9, "login"),
        (8, 30, "share"),
    ]
    events = [
        (user, start + timedelta(n), event_type, start + timedelta(n))
        for user, n, event_type in visits
    ]
    schema = "user_id int, event_time timestamp_ntz, event_type string, received_at timestamp_ntz"
    users = frame("user_id int, signup_date date", [])
    baseline, with_clock_skew = (
        estimate_first_action_effect(
            frame(schema, events + outliers), users, "share"
        ).filter("tenure = 'all'")
        for outliers in ([], [(7, datetime(2030, 1, 1), "share", start)])
    )
    overall = baseline.first()
    assert with_clock_skew.first() == overall
    assert (overall.matched_first_timers, overall.too_recent_first_timers) == (3, 1)
    assert overall.effect_high - overall.effect > 4 * overall.standard_error > 0


def test_authorization_separates_rare_payment_methods_with_opposite_outcomes(
    spark, frame
):
    payments = spark.range(100_000).selectExpr(
        "id AS transaction_id",
        "1L AS merchant_id",
        "if(id < 2, TIMESTAMP_NTZ '2026-02-01', TIMESTAMP_NTZ '2025-02-01') AS created_at",
        "if(id < 1600, if(id % 2 = 0, 'always', 'never'), 'usual') AS payment_method",
        "10.0 AS base_amount",
        "id % 2 = 0 AS is_authorized",
    )
    merchants = frame("merchant_id bigint, tier string", [])
    scored = predict_authorization(payments, merchants, date(2026, 1, 1)).drop(
        "is_authorized"
    )
    probabilities = dict(collect_rows(scored))
    assert probabilities[0] > 0.9 and probabilities[1] < 0.1


def test_glm_gives_distinct_scores_to_close_inputs(frame):
    training_df = frame(
        "x double, y int", [(0.01, 0), (0.02, 0), (0.03, 1), (0.04, 1)] * 5
    )
    model = fit_glm(training_df, {"x": col("x")}, col("y"), "binomial")
    scores = [
        score
        for _, score in sorted(
            set(collect_rows(training_df.select("x", model.score())))
        )
    ]
    assert scores[0] < scores[1] < 0 < scores[2] < scores[3]


def test_auc_distinguishes_close_scores(frame):
    scores = [
        (0.1, False),
        (0.5, False),
        (0.5, True),
        (0.500001, True),
        (0.500002, False),
    ]
    metrics = evaluate_classifier(frame("p double, y boolean", scores), "p", "y")
    assert metrics.first().auc == pytest.approx((1.5 + 2) / 6)
