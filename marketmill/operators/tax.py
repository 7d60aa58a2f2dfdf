"""Estimate the sales tax (ICMS) included in payments and allocate it to line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import MONEY, money_sum_or_zero
from marketmill.operators.finance import (
    ITEM_KEY,
    order_item_totals,
    order_payment_totals,
)
from marketmill.operators.joins import lookup, with_group_aggregates
from marketmill.operators.ordering import with_running_sums
from marketmill.runtime import checkpoint


def estimate_tax(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate tax as payments minus price and freight, floored at zero, for orders with both items and payments."""
    difference = (
        F.col("payment_total") - F.col("total_price") - F.col("total_freight")
    ).cast(MONEY)
    return (
        order_item_totals(items)
        .join(order_payment_totals(payments), "order_id")
        .select(
            "order_id",
            *alias_columns(
                item_subtotal=F.col("total_price"),
                freight_subtotal=F.col("total_freight"),
            ),
            "payment_total",
            *alias_columns(
                difference=difference, estimated_icms=F.greatest(difference, F.lit(0))
            ),
        )
    )


def allocate_tax(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's tax to its line items pro rata by price, or equally if none has a positive price.

    Each line gets its cumulative allocation, rounded down to whole cents, minus that of the previous line. Every
    allocation is thus within a cent of its exact value, and they sum to the order's tax. Only taxed orders are sorted.
    """
    positive_price_sum = money_sum_or_zero(F.when(F.col("price") > 0, F.col("price")))
    taxed_orders = (
        estimate_tax(items, payments)
        .where(F.col("estimated_icms") > 0)
        .select("order_id", F.col("estimated_icms").alias("order_icms"))
    )
    lines = items.groupBy(*ITEM_KEY).agg(positive_price_sum.alias("line_price"))
    lines = checkpoint(lookup(lines, taxed_orders, "order_id"))
    taxed_lines = lines.where(F.isnotnull("order_icms"))
    order_totals = taxed_lines.groupBy("order_id").agg(
        *alias_columns(
            order_price=money_sum_or_zero("line_price"), line_count=F.count("*")
        )
    )

    has_price = F.col("order_price") > 0
    weighted_lines = with_group_aggregates(
        taxed_lines, order_totals, ["order_id"], size="line_count"
    ).withColumns(
        {
            "weight": F.when(has_price, F.col("line_price") * 100)
            .otherwise(1)
            .cast("bigint"),
            "all_weight": F.when(has_price, F.col("order_price") * 100)
            .otherwise(F.col("line_count"))
            .cast("bigint"),
            "tax_cents": (F.col("order_icms") * 100).cast("decimal(20,0)"),
        }
    )
    allocated_cents = F.expr(
        "tax_cents * weight_so_far div all_weight - tax_cents * (weight_so_far - weight) div all_weight"
    )
    allocated_lines = with_running_sums(
        weighted_lines, {"weight_so_far": "weight"}, ["order_item_id"], ["order_id"]
    ).select(
        *lines.columns,
        (allocated_cents.cast("decimal(20,0)") / 100).cast(MONEY).alias("icms_value"),
    )
    zero = F.lit(0).cast(MONEY)
    return allocated_lines.unionByName(
        lines.where(F.isnull("order_icms")).withColumns(
            {"order_icms": zero, "icms_value": zero}
        )
    )
