"""Business rules shared across reports for order validity, revenue and customer identity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import flag, alias_columns
from marketmill.functions.numbers import money_sum
from marketmill.operators.joins import lookup

# Orders with these statuses count as sales.
VALID_STATUSES = ("delivered", "shipped", "approved")

# One person may have several customer records, each with its own customer_id.
UNIQUE_CUSTOMER_ID = "customer_unique_id"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"


def is_valid() -> Column:
    return F.col("order_status").isin(*VALID_STATUSES)


def has_status(status: str) -> Column:
    """Return whether the order status equals `status`; never null."""
    return F.col("order_status").eqNullSafe(status)


def is_late() -> Column:
    """Return whether the order arrived after its estimated delivery time; null if either timestamp is null."""
    return F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)


def was_delivered_late() -> Column:
    return has_status("delivered") & flag(is_late())


def with_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's `item_count` and `revenue` (excluding freight). Both are null for orders without items.

    Items are aggregated before the join, which needs no extra shuffle and makes the join one-to-one.
    """
    order_totals = items.groupBy("order_id").agg(
        *alias_columns(item_count=F.count("*"), revenue=money_sum("price"))
    )
    return orders.join(order_totals, "order_id", "left")


def filter_valid_sales(orders: DataFrame) -> DataFrame:
    """Filter the output of `with_revenue` to orders with a valid status and at least one item."""
    return orders.where(is_valid() & F.isnotnull("item_count"))


def with_unique_customer_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_unique_id` by joining on `customer_id`. Rows without a matching customer are dropped."""
    return lookup(
        orders,
        customers.select("customer_id", UNIQUE_CUSTOMER_ID),
        "customer_id",
        "inner",
    )


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null purchase timestamp."""
    return orders.where(F.isnotnull(PURCHASED_AT))
