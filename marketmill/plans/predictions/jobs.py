"""Jobs that train models on each unique customer's valid orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators.models import churn, clusters, forecast
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    filter_dated_orders,
    filter_valid_sales,
    with_unique_customer_id,
    with_revenue,
)
from marketmill.operators.revenue import revenue_daily
from marketmill.operators.segments import rfm_measures
from marketmill.plans.sales.jobs import AS_OF
from marketmill.runtime import checkpoint
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store

# Six months before AS_OF, so every prediction has a known label and the model can be evaluated.
CHURN_CUTOFF = date(2024, 7, 1)


def rfm_clusters(
    spark: SparkSession, source: str, *, as_of: date = AS_OF, segments: int = 5
) -> DataFrame:
    """Cluster unique customers by recency, frequency and monetary value, as an alternative to fixed quintiles."""
    raw = RawTables(spark, source)
    sales = with_unique_customer_id(
        filter_dated_orders(
            filter_valid_sales(with_revenue(raw.orders, raw.order_items))
        ),
        raw.customers,
    )
    return clusters.assign_rfm_clusters(
        rfm_measures(sales, as_of, UNIQUE_CUSTOMER_ID), segments
    )


def revenue_forecast(
    spark: SparkSession, source: str, output: str | None = None, *, horizon: int = 30
) -> DataFrame:
    """Forecast daily revenue, backtest on the latest 20% of the history, and write the forecast with error metrics."""
    raw = RawTables(spark, source)
    daily = checkpoint(
        revenue_daily(filter_valid_sales(with_revenue(raw.orders, raw.order_items)))
    )
    return Store(spark, output).write_with_report(
        "revenue_forecast",
        forecast.forecast_revenue(daily, horizon),
        lambda df: forecast.build_backtest_report(df, daily),
    )


def churn_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: date = CHURN_CUTOFF,
    months: int = 6
) -> DataFrame:
    """Predict customer churn after the cutoff date and write the scores with a ROC AUC report."""
    raw = RawTables(spark, source)
    scores = churn.score_churn_risk(
        with_unique_customer_id(raw.orders, raw.customers), cutoff, months
    )
    return Store(spark, output).write_with_report(
        "churn_scores", scores, churn.churn_report
    )
