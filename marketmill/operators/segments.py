"""Customer segmentation: new vs. returning customers, and recency, frequency and monetary (RFM) scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.dates import day_of
from marketmill.functions.numbers import money_sum, percent_half_up
from marketmill.operators.ordering import with_ntiles, with_top_flags
from marketmill.operators.orders import UNIQUE_CUSTOMER_ID, PURCHASED_AT, is_valid


def new_vs_returning(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers with exactly one valid order and those with more, by `customer_id` and by unique customer ID."""
    valid_orders = orders.where(is_valid() & F.isnotnull("customer_id"))
    by_customer_id = valid_orders.groupBy("customer_id").agg(
        F.count("*").alias("orders")
    )
    by_unique_id = (
        by_customer_id.join(customers, "customer_id")
        .groupBy(UNIQUE_CUSTOMER_ID)
        .agg(F.sum("orders").alias("orders"))
    )
    return _count_by_customer_type(by_customer_id, "customer_id").unionByName(
        _count_by_customer_type(by_unique_id, UNIQUE_CUSTOMER_ID)
    )


def _count_by_customer_type(order_counts: DataFrame, customer_key: str) -> DataFrame:
    type_counts = order_counts.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("orders") == 1).alias("New Customer"),
        F.count_if(F.col("orders") > 1).alias("Returning Customer"),
    )
    return (
        type_counts.unpivot("customers", None, "customer_type", "customer_count")
        .where(F.col("customer_count") > 0)
        .select(
            F.lit(customer_key).alias("customer_key"),
            "customer_type",
            "customer_count",
            percent_half_up("customer_count", "customers")
            .cast("decimal(5,2)")
            .alias("percentage"),
        )
    )


def rfm_measures(
    sales: DataFrame,
    as_of: date,
    customer_key: str = "customer_id",
    *,
    count_orders: bool = False,
) -> DataFrame:
    """Compute each customer's calendar days since last purchase, item (or order) count, and revenue."""
    return sales.groupBy(customer_key).agg(
        *alias_columns(
            recency_days=F.datediff(F.lit(as_of), day_of(F.max(PURCHASED_AT))),
            frequency=F.count("*") if count_orders else F.sum("item_count"),
            monetary=money_sum("revenue"),
        )
    )


def rfm_scores(
    measures: DataFrame, customer_key: str = "customer_id", num_tiles: int = 5
) -> DataFrame:
    """Add the three RFM scores, from 1 (worst) to `num_tiles` (best), and concatenate them into `rfm_segment`."""
    sort_keys = _rfm_sort_keys()
    return with_ntiles(measures, sort_keys, customer_key, num_tiles).withColumn(
        "rfm_segment", F.concat(*sort_keys)
    )


def mark_top_spenders(
    scores: DataFrame, customer_key: str = "customer_id", n: int = 20
) -> DataFrame:
    """Add an `in_top_<n>` flag for the top `n` customers by monetary value."""
    return with_top_flags(
        scores, {f"in_top_{n}": F.desc_nulls_last("monetary")}, customer_key, n
    )


def rfm_grid(
    measures: DataFrame,
    customer_key: str = "customer_id",
    num_tiles: int = 5,
    *,
    scored: DataFrame | None = None,
) -> DataFrame:
    """Count customers by recency and frequency score. Pass `scored` to reuse precomputed `rfm_scores`."""
    sort_keys = {
        name: sort_key
        for name, sort_key in _rfm_sort_keys().items()
        if name != "m_score"
    }
    scored = (
        with_ntiles(measures, sort_keys, customer_key, num_tiles)
        if scored is None
        else scored
    )
    return scored.groupBy(*sort_keys).agg(F.count("*").alias("customer_count"))


def _rfm_sort_keys() -> dict[str, Column]:
    return {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
