"""Spend per unique customer: rankings, concentration and payment methods.

Includes orders of any status, as well as duplicate, zero and negative payments. Payments without a matching
order and customer are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import flag, alias_columns
from marketmill.functions.numbers import (
    MONEY,
    correlation,
    money_average,
    money_sum,
    money_sum_or_zero,
    percent,
    total,
)
from marketmill.operators.distributions import box_stats, measurements
from marketmill.operators.joins import lookup, with_group_aggregates
from marketmill.operators.ordering import (
    descending,
    with_rank,
    with_running_sums,
    with_top_flags,
)
from marketmill.operators.orders import UNIQUE_CUSTOMER_ID, with_unique_customer_id
from marketmill.runtime import checkpoint

SPEND = "total_payment_amount"
AMOUNT = "order_payment_amount"


def customer_payment_totals(
    payments: DataFrame,
    orders: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Sum payments for each unique customer with a payment row. The total is null if all values are null.

    Aggregating by order, then `customer_id`, then unique customer ID keeps one row per join key on each side,
    avoiding skew from high-volume keys. Omit `customers` if `orders` comes from `with_unique_customer_id`.
    Omit `orders` as well if `payments` comes from `payment_details`.
    """
    if orders is None:
        return payments.groupBy(UNIQUE_CUSTOMER_ID).agg(money_sum(AMOUNT).alias(SPEND))
    spend_sum = money_sum(SPEND).alias(SPEND)
    order_totals = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias(SPEND)
    )
    customer_payments = order_totals.join(orders, "order_id")
    if customers is not None:
        customer_payments = (
            customer_payments.groupBy("customer_id")
            .agg(spend_sum)
            .join(customers, "customer_id")
        )
    return customer_payments.groupBy(UNIQUE_CUSTOMER_ID).agg(spend_sum)


def customer_payment_rank(totals: DataFrame) -> DataFrame:
    """Add `payment_rank` to `customer_payment_totals`. Ties share a rank: totals of 50, 50 and 10 rank 1, 1 and 3."""
    return with_rank(checkpoint(totals), SPEND, "payment_rank")


def ranking_report(totals: DataFrame) -> DataFrame:
    return totals.agg(
        *alias_columns(
            customer_count=F.count("*"),
            total_paid=money_sum_or_zero(SPEND),
            mean_per_customer=money_average(money_sum(SPEND), F.count(SPEND)),
        )
    )


def zero_payers(totals: DataFrame) -> DataFrame:
    return totals.where(F.col(SPEND) == 0).select(UNIQUE_CUSTOMER_ID, SPEND)


def cumulative_share(totals: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Compute the running total and percentage in descending spend order, flagging rows at or below `threshold_pct`."""
    totals = checkpoint(totals.where(F.isnotnull(SPEND)))
    sum_columns = {"position": F.lit(1), "cumulative_amount": SPEND}
    running_totals = with_running_sums(
        totals, sum_columns, [descending(SPEND), UNIQUE_CUSTOMER_ID]
    )
    grand_total = F.lit(totals.agg(money_sum_or_zero(SPEND)).first()[0])
    cumulative_amount = F.col("cumulative_amount").cast(MONEY)
    # Cross-multiply so that division rounding cannot exclude a share exactly at the threshold.
    within_threshold = (grand_total != 0) & (
        F.signum(cumulative_amount * 100 - grand_total * threshold_pct)
        != F.signum(grand_total)
    )
    return running_totals.select(
        UNIQUE_CUSTOMER_ID,
        "position",
        SPEND,
        cumulative_amount.alias("cumulative_amount"),
        percent(cumulative_amount, grand_total).alias("cumulative_percentage"),
        flag(within_threshold).alias(f"within_{threshold_pct}"),
    )


def pareto_report(shares: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Return the count and percentage of customers in `cumulative_share` that fall within `threshold_pct`."""
    within_count = F.count_if(f"within_{threshold_pct}")
    return shares.agg(
        *alias_columns(
            customer_count=F.count("*"),
            customers_within=within_count,
            customers_within_pct=percent(within_count, F.count("*")),
        )
    )


def rank_decile_stats(
    totals: DataFrame, bins: int = 10, *, ranking: DataFrame | None = None
) -> DataFrame:
    """Compute box plot statistics of spend per rank decile. Tied customers share a decile, so some may be empty.

    Pass `ranking` to reuse a precomputed `customer_payment_rank` of these totals.
    """
    if ranking is None:
        totals = checkpoint(totals.where(F.isnotnull(SPEND)).select(SPEND))
        ranking = with_rank(totals, SPEND, "payment_rank")
    last_index = max(totals.where(F.isnotnull(SPEND)).count() - 1, 1)
    # The k-th bin edge is below a rank if and only if k * last_index < bins * (rank - 1).
    decile = F.expr(
        f"int(greatest({bins} * (payment_rank - 1) - 1, 0) div {last_index})"
    )
    ranked = checkpoint(
        ranking.where(F.isnotnull(SPEND)).select(SPEND, decile.alias("rank_decile"))
    )
    return box_stats(
        measurements(ranked, [SPEND], ["rank_decile"]), ["rank_decile"]
    ).select(
        "rank_decile",
        F.col("value_count").alias("customer_count"),
        *("mean", "stddev", "min_value", "q1", "median", "q3", "max_value"),
        *("lower_whisker", "upper_whisker", "outlier_count"),
    )


def payment_details(
    payments: DataFrame, orders: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Sum payments by order and raw payment type, and add the unique customer ID.

    Omit `customers` if `orders` comes from `with_unique_customer_id`.
    """
    amounts = payments.groupBy("order_id", "payment_type").agg(
        money_sum("payment_value").alias(AMOUNT)
    )
    if customers is None:
        details = lookup(
            amounts, orders.select("order_id", UNIQUE_CUSTOMER_ID), "order_id", "inner"
        )
    else:
        details = with_unique_customer_id(
            lookup(
                amounts, orders.select("order_id", "customer_id"), "order_id", "inner"
            ),
            customers,
        )
    return details.select(UNIQUE_CUSTOMER_ID, "order_id", "payment_type", AMOUNT)


def customer_payment_stats(details: DataFrame) -> DataFrame:
    """Aggregate `payment_details` into a row count, non-null amount count and total per unique customer."""
    return details.groupBy(UNIQUE_CUSTOMER_ID).agg(
        F.count("*").alias("detail_count"),
        F.count(AMOUNT).alias("amount_count"),
        money_sum(AMOUNT).alias(SPEND),
    )


def with_customer_mean(
    details: DataFrame, *, persons: DataFrame | None = None
) -> DataFrame:
    """Add `avg_order_amount`, the mean amount across all of the customer's detail rows.

    Pass `persons` to reuse precomputed `customer_payment_stats`.
    """
    details = checkpoint(details)
    persons = customer_payment_stats(details) if persons is None else persons
    details_with_stats = with_group_aggregates(
        details, persons, [UNIQUE_CUSTOMER_ID], size="detail_count"
    )
    return details_with_stats.select(
        *details.columns, money_average(SPEND, "amount_count").alias("avg_order_amount")
    )


def details_report(details: DataFrame) -> DataFrame:
    return details.agg(
        *alias_columns(
            detail_count=F.count("*"),
            total_paid=money_sum_or_zero(AMOUNT),
            mean_per_detail=money_average(money_sum(AMOUNT), F.count(AMOUNT)),
        )
    )


def payment_overview(persons: DataFrame) -> DataFrame:
    """Summarise `customer_payment_stats` in a single row.

    Reports totals, means, the number of zero-spend customers, and the correlation between detail count and spend.
    """
    return persons.agg(
        *alias_columns(
            customer_count=F.count("*"),
            detail_count=total("detail_count"),
            total_paid=money_sum_or_zero(SPEND),
            mean_per_customer=money_average(money_sum(SPEND), F.count(SPEND)),
            mean_per_detail=money_average(money_sum(SPEND), F.sum("amount_count")),
            zero_payers=F.count_if(F.col(SPEND) == 0),
            count_spend_correlation=correlation(
                "detail_count", F.zeroifnull(SPEND).cast("double")
            ),
        )
    )


def customer_payment_summary(persons: DataFrame, n: int = 10) -> DataFrame:
    """Return each customer's count, total and mean from `customer_payment_stats`, flagging the top `n` by each metric.

    `order_count` counts detail rows, so an order with two payment types counts twice.
    """
    summary = persons.select(
        UNIQUE_CUSTOMER_ID,
        *alias_columns(
            order_count=F.col("detail_count"),
            total_amount=F.zeroifnull(SPEND),
            avg_amount=money_average(SPEND, "amount_count"),
        ),
    )
    sort_keys = {
        "top_by_total": F.desc("total_amount"),
        "top_by_count": F.desc("order_count"),
        "top_by_avg": F.desc_nulls_last("avg_amount"),
    }
    return with_top_flags(checkpoint(summary), sort_keys, UNIQUE_CUSTOMER_ID, n)


def payment_method_summary(details: DataFrame) -> DataFrame:
    """Compute the order count, total amount and mean amount per order for each payment type."""
    return (
        details.where(F.isnotnull("payment_type"))
        .groupBy("payment_type")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                total_amount=money_sum_or_zero(AMOUNT),
                avg_amount=money_average(money_sum(AMOUNT), F.count(AMOUNT)),
            )
        )
    )


def payment_method_diversity(details: DataFrame) -> DataFrame:
    """Count unique customers by the number of distinct payment types they have used."""
    method_counts = details.groupBy(UNIQUE_CUSTOMER_ID).agg(
        F.count_distinct("payment_type").cast("int").alias("method_count")
    )
    return method_counts.groupBy("method_count").agg(
        F.count("*").alias("customer_count")
    )
