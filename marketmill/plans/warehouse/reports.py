"""The sales, customer and cohort reports that can be run together on the warehouse."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketmill.operators import intervals, spending
from marketmill.operators.distributions import density_curve
from marketmill.operators.joins import union_all
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    PURCHASED_AT,
    with_unique_customer_id,
)
from marketmill.plans.sales.marts import MARTS, control_total, sales_report_builders
from marketmill.runtime import on_demand
from marketmill.sources.raw import ShopTables
from marketmill.sources.store import Store

# Maps each report name to the SQL expression summed for its control total.
REPORTS = {name: control for name, (_, control) in MARTS.items()} | {
    "rfm_scores": "if(r_score = 5, monetary, NULL)",
    "customer_payment_rank": "payment_rank",
    "spend_pareto": "if(within_80, total_payment_amount, NULL)",
    "rank_decile_stats": "outlier_count",
    "payment_overview": "total_paid",
    "order_payment_details": "order_payment_amount",
    "payment_method_summary": "total_amount",
    "customer_payment_summary": "order_count",
    "payment_method_diversity": "customer_count",
    "customer_order_intervals": "days_between_orders",
    "interval_summary": "repeat_customers",
    "repeat_customers": "order_count",
    "interval_bands": "order_count",
    "monthly_repeat_orders": "repeat_order_count",
    "customer_histograms": "frequency",
    "spend_density_curve": "point",
}


def _customer_report_builders(tables: ShopTables) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each customer report. Shared intermediate results are computed lazily, at most once."""
    orders = on_demand(
        lambda: with_unique_customer_id(tables.orders, tables.customers).select(
            UNIQUE_CUSTOMER_ID, "order_id", PURCHASED_AT
        )
    )
    details = on_demand(lambda: spending.payment_details(tables.payments, orders()))
    totals = on_demand(lambda: spending.customer_payment_totals(details()))
    ranking = on_demand(lambda: spending.customer_payment_rank(totals()))
    customer_stats = on_demand(lambda: spending.customer_payment_stats(details()))
    order_intervals = on_demand(lambda: intervals.order_intervals(orders()))
    cadence = on_demand(lambda: intervals.compute_purchase_cadence(order_intervals()))
    return {
        "customer_payment_rank": ranking,
        "spend_pareto": lambda: spending.cumulative_share(totals()),
        "rank_decile_stats": lambda: spending.rank_decile_stats(
            totals(), ranking=ranking()
        ),
        "spend_density_curve": lambda: density_curve(totals(), spending.SPEND),
        "order_payment_details": lambda: spending.with_customer_mean(
            details(), persons=customer_stats()
        ),
        "payment_method_summary": lambda: spending.payment_method_summary(details()),
        "payment_method_diversity": lambda: spending.payment_method_diversity(
            details()
        ),
        "payment_overview": lambda: spending.payment_overview(customer_stats()),
        "customer_payment_summary": lambda: spending.customer_payment_summary(
            customer_stats()
        ),
        "monthly_repeat_orders": lambda: intervals.monthly_repeat_orders(
            orders(), intervals=order_intervals()
        ),
        "customer_order_intervals": order_intervals,
        "interval_summary": lambda: intervals.interval_summary(
            order_intervals(), rhythm=cadence()
        ),
        "repeat_customers": lambda: intervals.repeat_customers(
            order_intervals(), rhythm=cadence()
        ),
        "interval_bands": lambda: intervals.interval_bands(order_intervals()),
        "customer_histograms": lambda: intervals.customer_histograms(
            totals(), order_intervals(), rhythm=cadence()
        ),
    }


def write_reports(
    tables: ShopTables, names: Sequence[str], store: Store, as_of: date
) -> DataFrame:
    """Write the named REPORTS to reports/ and return control totals computed from the written data."""
    builders = sales_report_builders(
        tables, as_of, share_scores="rfm_scores" in names
    ) | _customer_report_builders(tables)
    written_reports = store.section("reports").write_all(
        {name: builders[name] for name in names}
    )
    return union_all(
        control_total(df, REPORTS[name], report=name)
        for name, df in written_reports.items()
    )
