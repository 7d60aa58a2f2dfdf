"""Dashboard data marts, built from shared intermediate results."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import money_sum_or_zero
from marketmill.operators import cohorts, revenue, segments
from marketmill.operators.joins import union_all
from marketmill.operators.orders import PURCHASED_AT, filter_valid_sales, with_revenue
from marketmill.operators.profiling.cells import Tables
from marketmill.runtime import on_demand
from marketmill.sources.store import Store

# Mart name -> (dashboard, SQL expression summed to produce the control total).
MARTS = {
    "revenue_by_period": ("sales", "if(grain = 'day', revenue, NULL)"),
    "revenue_yoy": ("sales", "monthly_revenue"),
    "top_products": ("sales", "total_revenue"),
    "top_categories": ("sales", "total_revenue"),
    "new_vs_returning": ("customer", "customer_count"),
    "headline_metrics": ("customer", "total_revenue"),
    "rfm_grid": ("customer", "customer_count"),
    "cohort_retention": ("cohort", "customer_count"),
    "retention_matrix": ("cohort", "cohort_size"),
    "cohort_ltv": ("cohort", "total_cohort_ltv"),
}


def sales_report_builders(
    tables: Tables, as_of: date, *, share_scores: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each mart in MARTS, the daily revenue series and the RFM scores.

    Items are joined to orders and to products at most once each, and every report derives from one of those joins.
    With `share_scores`, the RFM grid reuses the full RFM scores. This only helps if they are computed anyway,
    since the grid itself needs just the recency and frequency scores.
    """
    items = tables["order_items"]
    customers = tables["shop_customers"]
    translation = tables["category_translation"]
    columns = "customer_id", "order_status", PURCHASED_AT, "item_count", "revenue"
    orders = on_demand(
        lambda: with_revenue(tables["shop_orders"], items).select(*columns)
    )
    products = on_demand(lambda: revenue.product_sales(items, tables["products"]))
    measures = on_demand(
        lambda: segments.rfm_measures(filter_valid_sales(orders()), as_of)
    )
    scores = on_demand(lambda: segments.rfm_scores(measures()))
    retention = on_demand(lambda: cohorts.cohort_retention(orders()))
    return {
        "cohort_ltv": lambda: cohorts.cohort_ltv(cohorts.lifetime_values(orders())),
        "cohort_retention": retention,
        "rfm_grid": lambda: segments.rfm_grid(
            measures(), scored=scores() if share_scores else None
        ),
        "rfm_scores": lambda: segments.mark_top_spenders(scores()),
        "top_products": lambda: revenue.top_products(products(), translation),
        "top_categories": lambda: revenue.top_categories(products(), translation),
        "new_vs_returning": lambda: segments.new_vs_returning(orders(), customers),
        "headline_metrics": lambda: revenue.headline_metrics(orders()),
        "revenue_by_period": lambda: revenue.revenue_by_period(
            filter_valid_sales(orders())
        ),
        "revenue_days": lambda: revenue.daily_revenue_series(
            filter_valid_sales(orders())
        ),
        "revenue_yoy": lambda: revenue.revenue_yoy(filter_valid_sales(orders())),
        "retention_matrix": lambda: cohorts.retention_matrix(retention()),
    }


def write_marts(tables: Tables, store: Store, as_of: date) -> DataFrame:
    """Write the MARTS and the daily revenue series, and return control totals computed from the written marts."""
    builders = sales_report_builders(tables, as_of)
    marts = store.section("marts").write_all(
        {name: builders[name] for name in (*reversed(MARTS), "revenue_days")}
    )
    return union_all(
        control_total(marts[name], control_expr, dashboard=dashboard, mart=name)
        for name, (dashboard, control_expr) in MARTS.items()
    )


def control_total(report: DataFrame, control_expr: str, /, **labels: str) -> DataFrame:
    """Return one row with the labels, the report's `row_count` and the sum of `control_expr` as `control_total`."""
    agg_exprs = alias_columns(
        row_count=F.count("*"), control_total=money_sum_or_zero(F.expr(control_expr))
    )
    return report.agg(
        *(F.lit(value).alias(name) for name, value in labels.items()), *agg_exprs
    )
