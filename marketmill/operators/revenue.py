"""Revenue over time, best sellers and headline metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.dates import day_of, month_start
from marketmill.functions.numbers import (
    money_average,
    money_sum,
    money_sum_or_zero,
    percent,
    percent_half_up,
    total,
)
from marketmill.operators.joins import lookup
from marketmill.operators.ordering import top_n, with_rank
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    PURCHASED_AT,
    filter_dated_orders,
    has_status,
    is_valid,
)
from marketmill.operators.products import translate_categories
from marketmill.runtime import checkpoint

GRAINS = ("day", "month", "year")


def revenue_by_period(sales: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Sum revenue by grain and `period_start`. Sales with no purchase timestamp form a null period in each grain."""
    daily = sales.groupBy(day_of(PURCHASED_AT).alias("day")).agg(
        money_sum("revenue").alias("revenue")
    )
    return (
        daily.withColumns(
            {grain: F.trunc("day", grain) for grain in grains if grain != "day"}
        )
        .unpivot("revenue", list(grains), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(money_sum("revenue").alias("revenue"))
    )


def revenue_daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy(day_of(PURCHASED_AT).alias("purchase_date")).agg(
        money_sum("revenue").alias("daily_revenue")
    )


def revenue_monthly(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_start(PURCHASED_AT).alias("purchase_month")).agg(
        money_sum("revenue").alias("monthly_revenue")
    )


def revenue_yearly(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.year(PURCHASED_AT).alias("purchase_year")).agg(
        money_sum("revenue").alias("yearly_revenue")
    )


def daily_revenue_series(
    sales: DataFrame, n: int = 30, *, latest: bool = False
) -> DataFrame:
    """Return the `n` earliest (or latest) days with revenue for the daily chart."""
    return (
        revenue_daily(sales)
        .dropna()
        .orderBy("purchase_date", ascending=not latest)
        .limit(n)
    )


def revenue_yoy(sales: DataFrame) -> DataFrame:
    """Compute year-over-year monthly revenue growth against both a 12-row lag and the same month a year earlier.

    The two differ after a month without sales. The windows operate on only one row per month.
    """
    monthly = revenue_monthly(filter_dated_orders(sales)).select(
        *alias_columns(year=F.year("purchase_month"), month=F.month("purchase_month")),
        "monthly_revenue"
    )
    month_window = Window.orderBy(F.col("year") * 12 + F.col("month"))
    revenue = F.col("monthly_revenue")
    lagged_revenue = F.lag(revenue, 12).over(month_window)
    calendar_prev_revenue = F.max(revenue).over(month_window.rangeBetween(-12, -12))
    return monthly.withColumns(
        {
            "prev_year_revenue": lagged_revenue,
            "yoy_growth_percent": percent_half_up(
                revenue - lagged_revenue, lagged_revenue
            ),
            "calendar_prev_revenue": calendar_prev_revenue,
            "calendar_growth_percent": percent_half_up(
                revenue - calendar_prev_revenue, calendar_prev_revenue
            ),
        }
    )


def revenue_by_city(sales: DataFrame, standardized_customers: DataFrame) -> DataFrame:
    """Aggregate orders, unique customers and revenue by state and standardised city, ranking cities within each state."""
    city_totals = (
        lookup(sales, standardized_customers, "customer_id", "inner")
        .groupBy("customer_state", F.col("standardized_city_name").alias("city"))
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                customer_count=F.count_distinct(UNIQUE_CUSTOMER_ID),
                revenue=money_sum_or_zero("revenue"),
            )
        )
    )
    ranked = with_rank(
        checkpoint(city_totals),
        "revenue",
        "state_rank",
        partition_by=["customer_state"],
    )
    return ranked.withColumn("state_rank", F.col("state_rank").cast("int"))


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each known product's category, item count, priced item count and revenue, regardless of order status."""
    product_totals = items.groupBy("product_id").agg(
        *alias_columns(
            total_orders=F.count("*"),
            priced_items=F.count("price"),
            total_revenue=money_sum("price"),
        )
    )
    category = F.first("product_category_name").alias("product_category_name")
    return product_totals.join(
        products.groupBy("product_id").agg(category), "product_id"
    )


def top_products(
    product_totals: DataFrame, translation: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue from `product_sales`. `total_orders` counts item rows."""
    return top_n(
        translate_categories(product_totals, translation),
        [F.desc_nulls_last("total_revenue"), "product_id"],
        n,
    ).select(
        "position",
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "total_orders",
        "total_revenue",
        money_average("total_revenue", "priced_items").alias("avg_price"),
        money_average("total_revenue", "total_orders").alias("revenue_per_order"),
    )


def top_categories(
    product_totals: DataFrame, translation: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` English categories by revenue from `product_sales`. Untranslated categories form one group."""
    category_totals = (
        translate_categories(product_totals, translation)
        .groupBy("product_category_name_english")
        .agg(
            *alias_columns(
                total_orders=F.sum("total_orders"),
                total_revenue=money_sum("total_revenue"),
                avg_price=money_average(
                    money_sum("total_revenue"), F.sum("priced_items")
                ),
            )
        )
    )
    return top_n(
        category_totals,
        [
            F.desc_nulls_last("total_revenue"),
            F.asc_nulls_last("product_category_name_english"),
        ],
        n,
    )


def headline_metrics(orders: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Aggregate the orders from `with_revenue` into a single row of KPIs.

    Reports revenue, order count, customer count and average cart value for valid orders, and the percentage
    of all orders that were delivered.
    """
    cart_value = F.when(is_valid(), F.col("revenue"))
    customer_totals = orders.groupBy(customer_key).agg(
        *alias_columns(
            placed=F.count("*"),
            valid=F.count_if(is_valid()),
            delivered=F.count_if(has_status("delivered")),
            carts=F.count(cart_value),
            revenue=F.sum(cart_value),
        )
    )
    return customer_totals.agg(
        *alias_columns(
            total_revenue=money_sum_or_zero("revenue"),
            total_orders=total("valid"),
            total_customers=F.count_if(F.col("valid") > 0),
            avg_cart_value=money_average(money_sum("revenue"), F.sum("carts")),
            conversion_rate_percent=percent(F.sum("delivered"), F.sum("placed")),
        )
    )
