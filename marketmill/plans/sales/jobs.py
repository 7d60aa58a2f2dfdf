"""Jobs that compute the dashboard metrics, individually or as a full refresh.

As on the dashboards, "customer" means a customer record (`customer_id`) unless a job specifies unique customers.

`source` is a raw table directory or the output directory of a warehouse load, in which case only loaded rows are used.
The city, seller, distance and order fact jobs always require the raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators import cohorts, fulfilment, geography, revenue, segments
from marketmill.operators.finance import Ledger
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    filter_dated_orders,
    filter_valid_sales,
    with_unique_customer_id,
    with_revenue,
)
from marketmill.plans.sales.marts import write_marts
from marketmill.sources.raw import RawTables, ShopTables
from marketmill.sources.store import Store
from marketmill.sources.warehouse import LoadedTables, Warehouse, load_report_tables

# Default reference date for computing recency.
AS_OF = date(2025, 1, 1)


def kpi_marts_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    from_warehouse: bool = False
) -> DataFrame:
    """Write the data marts for all three dashboards under marts/ and return their control totals.

    With `from_warehouse`, read the warehouse in `source` even if the directory also contains raw tables.
    """
    tables = (
        LoadedTables(Warehouse(Store(spark, source)))
        if from_warehouse
        else load_report_tables(spark, source)
    )
    return write_marts(tables, Store(spark, output), as_of)


def revenue_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Compute the revenue of valid orders per day, month and year."""
    return revenue.revenue_by_period(_load_sales(spark, source)).orderBy(
        "grain", "period_start"
    )


def revenue_daily(spark: SparkSession, source: str) -> DataFrame:
    """Compute the revenue of valid orders per day."""
    return revenue.revenue_daily(_load_sales(spark, source)).orderBy("purchase_date")


def revenue_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute the revenue of valid orders per month."""
    return revenue.revenue_monthly(_load_sales(spark, source)).orderBy("purchase_month")


def revenue_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Compute the revenue of valid orders per year."""
    return revenue.revenue_yearly(_load_sales(spark, source)).orderBy("purchase_year")


def revenue_days(
    spark: SparkSession, source: str, *, n: int = 30, latest: bool = False
) -> DataFrame:
    """Return the time series for the daily chart: the earliest or latest `n` days with revenue."""
    return revenue.daily_revenue_series(_load_sales(spark, source), n, latest=latest)


def revenue_yoy(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly revenue year over year, using both a 12-row lag and the same month of the previous year."""
    return revenue.revenue_yoy(_load_sales(spark, source))


def revenue_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, orders and buyers per standardised customer city, ranked within each state."""
    raw = RawTables(spark, source)
    return revenue.revenue_by_city(
        filter_valid_sales(_orders(raw)), _standardized_customers(raw)
    )


def top_products(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue, including orders of any status."""
    tables = load_report_tables(spark, source)
    return revenue.top_products(
        revenue.product_sales(tables.order_items, tables.products),
        tables.translation,
        n,
    )


def top_categories(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Return the top `n` categories by revenue, using English names and including orders of any status."""
    tables = load_report_tables(spark, source)
    return revenue.top_categories(
        revenue.product_sales(tables.order_items, tables.products),
        tables.translation,
        n,
    )


def headline_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the headline KPIs: revenue, orders, customers, average order value and conversion rate."""
    return revenue.headline_metrics(_orders(load_report_tables(spark, source)))


def new_vs_returning(spark: SparkSession, source: str) -> DataFrame:
    """Segment customers into one-time and returning buyers, both by customer record and by unique customer."""
    tables = load_report_tables(spark, source)
    return segments.new_vs_returning(tables.orders, tables.customers)


def rfm_scores(spark: SparkSession, source: str, *, as_of: date = AS_OF) -> DataFrame:
    """Score every customer by recency, frequency and monetary quintile, and flag the top 20 spenders."""
    return segments.mark_top_spenders(
        segments.rfm_scores(segments.rfm_measures(_load_sales(spark, source), as_of))
    )


def rfm_grid(spark: SparkSession, source: str, *, as_of: date = AS_OF) -> DataFrame:
    """Count customers by recency and frequency quintile."""
    return segments.rfm_grid(
        segments.rfm_measures(_load_sales(spark, source), as_of)
    ).orderBy("r_score", "f_score")


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again in each subsequent month."""
    return cohorts.cohort_retention(load_report_tables(spark, source).orders).orderBy(
        "cohort_month", "period_number"
    )


def retention_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot cohort retention to one row per cohort, with one value per month since acquisition."""
    retention = cohorts.cohort_retention(load_report_tables(spark, source).orders)
    return cohorts.retention_matrix(retention).orderBy("cohort_month")


def cohort_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, exact median and total lifetime value of each monthly cohort."""
    return cohorts.cohort_ltv(
        cohorts.lifetime_values(_orders(load_report_tables(spark, source)))
    ).orderBy("cohort_month")


def approx_cohort_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median lifetime value of each monthly cohort of unique customers in a single pass."""
    tables = load_report_tables(spark, source)
    return cohorts.approx_cohort_ltv(
        cohorts.lifetime_values(
            with_unique_customer_id(
                filter_dated_orders(_orders(tables)), tables.customers
            ),
            UNIQUE_CUSTOMER_ID,
        )
    )


def monthly_churn(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, reactivated and churned unique customers per month."""
    tables = load_report_tables(spark, source)
    return cohorts.monthly_churn(
        with_unique_customer_id(tables.orders, tables.customers), UNIQUE_CUSTOMER_ID
    )


def order_fact_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one denormalised row per order: unique customer, location, amounts, delivery outcome and review score."""
    raw = RawTables(spark, source)
    facts = fulfilment.build_order_facts(
        Ledger.of(raw), raw.reviews, _standardized_customers(raw)
    )
    return Store(spark, output).write("order_facts", facts)


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Score every seller on revenue, late deliveries and customer reviews."""
    raw = RawTables(spark, source)
    return fulfilment.build_seller_scorecard(
        raw.sellers, raw.order_items, raw.orders, raw.reviews
    )


def delivery_by_distance(
    spark: SparkSession, source: str, *, band_km: int = 250
) -> DataFrame:
    """Aggregate transit time and late deliveries by seller-to-customer distance band."""
    raw = RawTables(spark, source)
    area_lookup = geography.build_area_lookup(raw.geolocation)
    bands = fulfilment.delivery_by_distance(
        raw.orders, raw.order_items, raw.customers, raw.sellers, area_lookup, band_km
    )
    return bands.orderBy("band_start_km")


def _orders(tables: ShopTables) -> DataFrame:
    return with_revenue(tables.orders, tables.order_items)


def _load_sales(spark: SparkSession, source: str) -> DataFrame:
    return filter_valid_sales(_orders(load_report_tables(spark, source)))


def _standardized_customers(raw: RawTables) -> DataFrame:
    return geography.standardize_customers(
        raw.customers, geography.build_area_lookup(raw.geolocation)
    )
