from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from marketmill.operators.models.churn import score_churn_risk
from marketmill.operators.models.forecast import forecast_revenue
from marketmill.operators.orders import with_unique_customer_id
from marketmill.plans.predictions import jobs
from marketmill.plans.sales.jobs import approx_cohort_ltv
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store
from tests.comparison import assert_same_rows, run_sql_definition
from tests.tables import make_items, order, make_customers

DAILY_REVENUE_SCHEMA = "purchase_date date, daily_revenue decimal(20,2)"


def test_rfm_clusters_are_compact_and_converged(spark, sample_source):
    clusters = jobs.rfm_clusters(spark, sample_source).toPandas()
    monetary = clusters.monetary.astype(float).clip(lower=0)
    features = np.column_stack(
        [clusters.recency_days, np.log(clusters.frequency), np.log1p(monetary)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters.segment) == set(range(5))
    centroids = np.array(
        [features[clusters.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == clusters.segment).mean() >= 0.98
    assert ((features - centroids[clusters.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_models_handle_identical_customers(spark, source):
    source_dir = source(
        shop_customers=make_customers("a", "b"),
        shop_orders=[
            order(customer_id, "2023-01-01", customer_id) for customer_id in "ab"
        ],
        order_items=make_items("a", "0.10") + make_items("b", "0.10"),
    )
    assert [row.segment for row in jobs.rfm_clusters(spark, source_dir).collect()] == [
        0,
        0,
    ]
    assert [
        row.churn_probability for row in jobs.churn_model(spark, source_dir).collect()
    ] == [0.75, 0.75]
    assert_same_rows(
        jobs.revenue_forecast(spark, source_dir).select("split", "forecast_revenue"),
        [("future", 0.2)] * 30,
    )


def test_churn_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_source, output
):
    scores = jobs.churn_model(spark, sample_source, output).toPandas()
    risk = scores.churn_probability.to_numpy()
    auc = (
        np.sign(risk[scores.churned][:, None] - risk[~scores.churned]).mean() + 1
    ) / 2
    assert auc >= 0.7
    assert risk.mean() == pytest.approx(scores.churned.mean(), abs=0.1)
    assert Store(spark, output).read(
        "churn_scores_report"
    ).first().area_under_roc == pytest.approx(auc)


def test_orders_after_cutoff_do_not_leak_into_churn_probabilities(spark, sample_source):
    raw = RawTables(spark, sample_source)
    orders = with_unique_customer_id(raw.orders, raw.customers)
    before_cutoff = orders.where(f"order_purchase_timestamp < '{jobs.CHURN_CUTOFF}'")
    assert_same_rows(
        *(
            score_churn_risk(df, jobs.CHURN_CUTOFF).drop("churned")
            for df in (orders, before_cutoff)
        )
    )


def test_forecast_beats_mean_baseline_on_holdout(spark, sample_source, output):
    daily_rows = (
        row.values() for row in run_sql_definition("revenue_daily", sample_source)
    )
    revenue = {
        day: amount
        for day, amount in daily_rows
        if day is not None and amount is not None
    }
    all_days = [
        min(revenue) + timedelta(n)
        for n in range((max(revenue) - min(revenue)).days + 1)
    ]
    train_days = all_days[: -(len(all_days) // 5)]
    test_days = all_days[-(len(all_days) // 5) :]

    forecast = jobs.revenue_forecast(spark, sample_source, output)
    assert_same_rows(
        forecast.drop("forecast_revenue"),
        [(day, "test", revenue.get(day, Decimal("0.00"))) for day in test_days]
        + [(all_days[-1] + timedelta(n), "future", None) for n in range(1, 31)],
    )
    actual, predicted = np.array(
        [row[2:] for row in forecast.where("split = 'test'").collect()], dtype=float
    ).T
    train_mean = np.mean([float(revenue.get(day, 0)) for day in train_days])
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse < baseline_rmse
    assert_same_rows(
        Store(spark, output).read("revenue_forecast_report"),
        [(len(test_days), rmse, baseline_rmse)],
    )


def test_forecast_is_fitted_without_clipping_revenue_outliers(table):
    amounts = [100] * 100 + [20_200] + [100] * 100
    rows = [
        (date(2023, 1, 1) + timedelta(n), Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    future = (
        forecast_revenue(table(rows, DAILY_REVENUE_SCHEMA), horizon=28)
        .where("split = 'future'")
        .collect()
    )
    assert np.mean([row.forecast_revenue for row in future]) == pytest.approx(
        200, rel=0.02
    )


def test_backtest_has_no_data_leakage_and_is_non_negative(table):
    def run_backtest(holdout_revenue):
        amounts = [900 - 11 * n for n in range(80)] + [holdout_revenue] * 20
        rows = [
            (date(2023, 1, 1) + timedelta(n), Decimal(amount))
            for n, amount in enumerate(amounts)
        ]
        return (
            forecast_revenue(table(rows, DAILY_REVENUE_SCHEMA))
            .where("split = 'test'")
            .drop("actual_revenue")
            .collect()
        )

    assert_same_rows(run_backtest(1), run_backtest(10**6))
    assert min(row.forecast_revenue for row in run_backtest(1)) == 0
