"""Reconcile orders with their payments and repair known data quality issues.

Items and payments are always aggregated per order before joining, since a row-level join would fan out and
inflate the amounts. All amounts are exact decimals.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import any_of, flag, alias_columns
from marketmill.functions.numbers import MONEY, money_sum_or_zero
from marketmill.operators.duplicates import drop_key_collisions
from marketmill.operators.joins import (
    is_broadcastable,
    lookup,
    combine_summaries,
    union_all,
)
from marketmill.operators.orders import has_status
from marketmill.runtime import checkpoint
from marketmill.sources.schemas import AMOUNT

ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")

TOLERANCE = Decimal("0.01")
MAX_USUAL_PAYMENTS = 10
MAX_USUAL_ITEMS = 15
GIFT_REASON = "acquisition_marketing"


class Ledger(NamedTuple):
    """The three financial tables: orders, items and payments."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, raw: Mapping[str, DataFrame]) -> "Ledger":
        return cls(raw["shop_orders"], raw["order_items"], raw["order_payments"])


def order_item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item count, distinct sellers and amounts per order. `order_total` skips rows missing price or freight."""
    return items.groupBy("order_id").agg(
        *alias_columns(
            item_count=F.count("*"),
            seller_count=F.count_distinct("seller_id"),
            total_price=money_sum_or_zero("price"),
            total_freight=money_sum_or_zero("freight_value"),
            order_total=money_sum_or_zero(F.col("price") + F.col("freight_value")),
        )
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, total amount, payment types and maximum installments per order."""
    payment_types = F.collect_set("payment_type")
    return payments.groupBy("order_id").agg(
        *alias_columns(
            payment_count=F.count("*"),
            payment_type_count=F.size(payment_types).cast("bigint"),
            payment_total=money_sum_or_zero("payment_value"),
            payment_types=F.array_join(F.sort_array(payment_types), ", "),
            max_installments=F.max("payment_installments"),
        )
    )


def reconcile_orders(ledger: Ledger, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return every order with its item and payment totals, their absolute difference and six anomaly flags."""
    is_unpaid = F.isnull("payment_count")
    return (
        ledger.orders.select("order_id", "order_status")
        .join(order_item_totals(ledger.items), "order_id", "left")
        .join(order_payment_totals(ledger.payments), "order_id", "left")
        .withColumns(
            {
                "payment_total": F.zeroifnull("payment_total"),
                "item_total": F.zeroifnull("order_total"),
            }
        )
        .withColumn(
            "amount_difference",
            F.abs(F.col("item_total") - F.col("payment_total")).cast(MONEY),
        )
        .withColumns(
            {
                "anomaly_no_items": F.isnull("item_count"),
                "anomaly_no_payment": is_unpaid,
                "anomaly_amount_mismatch": flag(F.col("amount_difference") > tolerance),
                "anomaly_many_payments": flag(
                    F.col("payment_count") > MAX_USUAL_PAYMENTS
                ),
                "anomaly_many_items": flag(F.col("item_count") > MAX_USUAL_ITEMS),
                "anomaly_delivered_no_payment": has_status("delivered") & is_unpaid,
            }
        )
    )


def find_critical_orders(
    reconciliation: DataFrame, threshold: int = 50, n: int = 5
) -> DataFrame:
    """Return all unpaid delivered orders and the `n` largest differences above `threshold`, each with its reason."""
    columns = (
        "order_id",
        "order_status",
        "item_total",
        "payment_total",
        "amount_difference",
    )
    is_unpaid = F.col("anomaly_delivered_no_payment")
    exceeds_threshold = F.col("amount_difference") > threshold
    candidates = checkpoint(
        reconciliation.where(is_unpaid | exceeds_threshold).select(*columns, is_unpaid)
    )
    by_reason = {
        "delivered_no_payment": candidates.where(is_unpaid),
        "large_difference": candidates.where(exceeds_threshold)
        .orderBy(F.desc("amount_difference"), "order_id")
        .limit(n),
    }
    return union_all(
        orders.select(F.lit(reason).alias("reason"), *columns)
        for reason, orders in by_reason.items()
    )


def flag_payment_anomalies(payments: DataFrame) -> DataFrame:
    """Add anomaly flags to each payment. A negative amount alone is treated as a refund, so it is not suspicious."""
    anomalies = _payment_anomaly_flags()
    is_suspicious = any_of(
        anomaly
        for name, anomaly in anomalies.items()
        if name != "anomaly_negative_amount"
    )
    return payments.withColumns({**anomalies, "is_suspicious": is_suspicious})


def _payment_anomaly_flags() -> dict[str, Column]:
    value = F.col("payment_value")
    payment_type = F.col("payment_type")
    return {
        "anomaly_zero_amount": flag(value == 0),
        "anomaly_negative_amount": flag(value < 0),
        "anomaly_zero_installments": flag(
            (payment_type == "credit_card") & (F.col("payment_installments") == 0)
        ),
        "anomaly_invalid_type": flag(payment_type == "not_defined"),
    }


def repair_payments(payments: DataFrame) -> DataFrame:
    """Set undefined payment types to voucher, and zero installments on credit card payments to one."""
    return payments.withColumns(_payment_repairs())


def _payment_repairs() -> dict[str, Column]:
    anomalies = _payment_anomaly_flags()
    return {
        "payment_type": F.when(anomalies["anomaly_invalid_type"], "voucher").otherwise(
            F.col("payment_type")
        ),
        "payment_installments": F.when(
            anomalies["anomaly_zero_installments"], 1
        ).otherwise(F.col("payment_installments")),
    }


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop all payments with a duplicate key and repair the rest, keeping flags for the original anomalies."""
    anomalies = _payment_anomaly_flags()
    return drop_key_collisions(payments, PAYMENT_KEY).withColumns(
        {
            **_payment_repairs(),
            "is_free_voucher": anomalies["anomaly_zero_amount"],
            "anomaly_zero_amount": anomalies["anomaly_zero_amount"],
            "anomaly_zero_installments": anomalies["anomaly_zero_installments"],
        }
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Drop all items with a duplicate key and set `is_duplicate` to false on the rest."""
    return drop_key_collisions(items, ITEM_KEY).withColumn("is_duplicate", F.lit(False))


def check_ledger(ledger: Ledger) -> Ledger:
    """Reconcile the orders and clean the items and payments. The reconciliation still counts every raw row."""
    return Ledger(
        reconcile_orders(ledger),
        clean_items(ledger.items),
        clean_payments(ledger.payments),
    )


def build_financial_report(raw: Ledger, checked: Ledger) -> DataFrame:
    """Return one row of financial data quality counts, given the raw ledger and its `check_ledger` output."""
    order_counts = checked.orders.agg(
        *alias_columns(
            total_orders=F.count("*"),
            orders_with_items=F.count("item_count"),
            orders_with_payments=F.count("payment_count"),
            delivered_orders_without_payment=F.count_if("anomaly_delivered_no_payment"),
            amount_mismatches=F.count_if("anomaly_amount_mismatch"),
        )
    )
    counts = combine_summaries(
        order_counts,
        raw.items.agg(F.count("*").alias("raw_items")),
        raw.payments.agg(F.count("*").alias("raw_payments")),
        checked.items.agg(F.count("*").alias("kept_items")),
        checked.payments.agg(
            *alias_columns(
                kept_payments=F.count("*"),
                zero_payments=F.count_if("anomaly_zero_amount"),
            )
        ),
    )
    return counts.select(
        *order_counts.columns,
        *alias_columns(
            duplicates_removed_items=F.col("raw_items") - F.col("kept_items"),
            duplicates_removed_payments=F.col("raw_payments") - F.col("kept_payments"),
            zero_amount_payments=F.col("zero_payments"),
            critical_anomalies_investigation_needed=F.col(
                "delivered_orders_without_payment"
            ),
        ),
    )


def drop_corrupt_orders(ledger: Ledger) -> Ledger:
    """Drop shipped orders that have no items, along with their payments."""
    shipped = ledger.orders.where(has_status("shipped")).select("order_id")
    corrupt = checkpoint(
        shipped.join(
            ledger.items.select("order_id").distinct(), "order_id", "left_anti"
        )
    )
    drop_corrupt = partial(
        lookup,
        table=corrupt,
        on="order_id",
        how="left_anti",
        broadcast=is_broadcastable(corrupt),
    )
    return Ledger(
        drop_corrupt(ledger.orders), ledger.items, drop_corrupt(ledger.payments)
    )


def flag_unusual_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Flag gift orders (delivered without any payment) and orders split across many payments.

    Detection uses only ids and statuses, so full order rows are shuffled only if the unusual orders are too
    many to broadcast.
    """
    payment_counts = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count")
    )
    is_gift = has_status("delivered") & flag(F.col("payment_count") == 0)
    is_fragmented = flag(F.col("payment_count") > MAX_USUAL_PAYMENTS)
    with_counts = orders.join(payment_counts, "order_id", "left").fillna(
        0, ["payment_count"]
    )
    unusual = checkpoint(
        with_counts.where(is_gift | is_fragmented)
        .select("order_id", "payment_count")
        .distinct()
    )
    flags = {
        "is_gift_order": is_gift,
        "gift_reason": F.when(is_gift, GIFT_REASON),
        "has_fragmented_vouchers": is_fragmented,
    }
    joined = lookup(
        orders,
        unusual,
        "order_id",
        match_nulls=["order_id"],
        broadcast=is_broadcastable(unusual),
    )
    return joined.withColumns(flags).drop("payment_count")


class LedgerPreprocessor:
    """Prepares a ledger for the warehouse: drops corrupt orders, flags unusual ones and repairs payments."""

    def __init__(self, raw: Ledger):
        self._raw = raw
        self._sound = drop_corrupt_orders(raw)

    def ledger(self) -> Ledger:
        """Return the prepared ledger. Item tax is initialized to zero; `tax.allocate_tax` provides an estimate."""
        orders, items, payments = self._sound
        return Ledger(
            flag_unusual_orders(orders, self._raw.payments),
            items.withColumns(
                {"icms_value": F.lit(0).cast(AMOUNT), "is_gift_item": F.lit(False)}
            ),
            repair_payments(payments),
        )

    def report(self, prepared_orders: DataFrame) -> DataFrame:
        """Return one row with counts of removed, flagged and corrected records."""
        anomalies = _payment_anomaly_flags()
        before = self._raw.orders.agg(F.count("*").alias("orders_before"))
        after = prepared_orders.agg(
            *alias_columns(
                orders_after=F.count("*"),
                gift_orders=F.count_if("is_gift_order"),
                fragmented_orders=F.count_if("has_fragmented_vouchers"),
            )
        )
        corrections = self._sound.payments.agg(
            *alias_columns(
                installments_corrected=F.count_if(
                    anomalies["anomaly_zero_installments"]
                ),
                payment_types_corrected=F.count_if(anomalies["anomaly_invalid_type"]),
            )
        )
        removed_count = F.col("orders_before") - F.col("orders_after")
        return combine_summaries(before, after, corrections).withColumn(
            "orders_removed", removed_count
        )
