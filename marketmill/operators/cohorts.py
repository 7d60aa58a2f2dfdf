"""Monthly cohort analysis: retention, lifetime value and churn.

A customer's cohort is the month of their first order of any status. Orders are aggregated to one row per customer
and month before any window function runs, so a window partition has at most one row per calendar month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.dates import month_start, calendar_months_between
from marketmill.functions.numbers import (
    money_average,
    money_sum,
    percent,
    percent_half_up,
)
from marketmill.operators.distributions import (
    MEDIAN,
    SKETCH_ACCURACY,
    describe,
    measurements,
)
from marketmill.operators.joins import lookup
from marketmill.operators.orders import PURCHASED_AT, filter_dated_orders, is_valid
from marketmill.runtime import checkpoint


def cohort_retention(orders: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Count customers with a valid order per cohort and month offset, and compute the retention rate.

    The rate is relative to the cohort's earliest active period. A first order may be invalid, so period 0 can be
    missing and the rate can exceed 100.
    """
    active_customer_months = (
        filter_dated_orders(orders)
        .groupBy(customer_key, month_start(PURCHASED_AT).alias("month"))
        .agg(F.bool_or(is_valid()).alias("bought"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(customer_key))
        )
        .where("bought")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("period_number")
    return (
        active_customer_months.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("period_number"),
        )
        .agg(F.count("*").alias("customer_count"))
        .withColumn("cohort_size", F.first("customer_count").over(cohort_window))
        .withColumn("retention_rate", percent_half_up("customer_count", "cohort_size"))
    )


def retention_matrix(retention: DataFrame) -> DataFrame:
    """Return one row per cohort with an array of retention rates indexed by period.

    All arrays have the same length, with null for periods without purchases.
    """
    rate_entry = F.struct("period_number", F.col("retention_rate").cast("double"))
    cohorts = retention.groupBy("cohort_month", "cohort_size").agg(
        *alias_columns(
            rates=F.map_from_entries(F.collect_list(rate_entry)),
            last_period=F.max("period_number"),
        )
    )
    periods = F.sequence(F.lit(0), F.max("last_period").over(Window.partitionBy()))
    return cohorts.withColumn("periods", periods).select(
        "cohort_month",
        "cohort_size",
        F.transform("periods", lambda period: F.try_element_at("rates", period)).alias(
            "retention_rates"
        ),
    )


def lifetime_values(orders: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Return the cohort month and total revenue from valid orders for each customer with a sale.

    `orders` must be the output of `with_revenue`.
    """
    return (
        orders.groupBy(customer_key)
        .agg(
            *alias_columns(
                cohort_month=month_start(F.min(PURCHASED_AT)),
                lifetime_value=money_sum(F.when(is_valid(), F.col("revenue"))),
                bought=F.bool_or(is_valid() & F.isnotnull("item_count")),
            )
        )
        .where("bought")
        .drop("bought")
    )


def cohort_ltv(customers: DataFrame) -> DataFrame:
    """Aggregate `lifetime_values` into each cohort's size and its mean, exact median and total LTV."""
    customers = checkpoint(customers.select("cohort_month", "lifetime_value"))
    cohorts = customers.groupBy("cohort_month").agg(
        *alias_columns(
            cohort_size=F.count("*"),
            avg_ltv=money_average(
                money_sum("lifetime_value"), F.count("lifetime_value")
            ),
            total_cohort_ltv=money_sum("lifetime_value"),
        )
    )
    medians = describe(
        measurements(customers, ["lifetime_value"], ["cohort_month"]),
        ["cohort_month"],
        MEDIAN,
    )
    return lookup(
        cohorts, medians, "cohort_month", match_nulls=["cohort_month"]
    ).select(
        "cohort_month",
        "cohort_size",
        "avg_ltv",
        F.col("median").alias("median_ltv"),
        "total_cohort_ltv",
    )


def approx_cohort_ltv(customers: DataFrame) -> DataFrame:
    """Aggregate non-null `lifetime_values` into each cohort's size, total and approximate median in one pass."""
    median = F.percentile_approx(
        F.col("lifetime_value").cast("double"), 0.5, SKETCH_ACCURACY
    )
    return (
        customers.where(F.isnotnull("lifetime_value"))
        .groupBy("cohort_month")
        .agg(
            *alias_columns(
                cohort_size=F.count("*"),
                total_cohort_ltv=money_sum("lifetime_value"),
                approx_median_ltv=median,
            )
        )
    )


def monthly_churn(orders: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Count new, retained, reactivated and churned customers per calendar month, including months with no orders."""
    previous_active_month = F.lag("month").over(
        Window.partitionBy(customer_key).orderBy("month")
    )
    month_gap = F.col("months_away")
    count_exprs = {
        "active_customers": F.count("*"),
        "new_customers": F.count_if(month_gap.isNull()),
        "retained_customers": F.count_if(month_gap == 1),
        "reactivated_customers": F.count_if(month_gap > 1),
    }
    active_months = (
        filter_dated_orders(orders)
        .where(is_valid())
        .select(customer_key, month_start(PURCHASED_AT).alias("month"))
        .distinct()
        .withColumn(
            "months_away", calendar_months_between(previous_active_month, "month")
        )
        .groupBy("month")
        .agg(*alias_columns(**count_exprs))
    )

    month_window = Window.orderBy("month")
    span_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    all_months = (
        active_months.withColumn("span", calendar_months_between("month", span_end))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "span")))
        .select(
            F.add_months("month", "step").alias("month"),
            *(
                F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ),
        )
    )
    previous_active_count = F.lag("active_customers", 1, 0).over(month_window)
    churned = previous_active_count - F.col("retained_customers")
    return all_months.withColumns(
        {
            "churned_customers": churned,
            "churn_rate_percent": percent(churned, previous_active_count),
        }
    )
