from decimal import Decimal

import pytest

from marketmill.operators.finance import LedgerPreprocessor
from marketmill.plans.accounting import jobs
from marketmill.sources.store import Store
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.tables import make_items, order, make_payments


def test_reconciliation_tolerates_one_cent_difference(spark, source):
    amounts = {
        "a": ("100.00", "100.01"),
        "b": ("10.00", "9.99"),
        "c": ("100.00", "100.02"),
    }
    folder = source(
        shop_orders=[order(order_id) for order_id in amounts],
        order_items=[
            item
            for order_id, (billed, _) in amounts.items()
            for item in make_items(order_id, billed)
        ],
        order_payments=[
            payment
            for order_id, (_, paid) in amounts.items()
            for payment in make_payments(order_id, paid)
        ],
    )
    mismatches = jobs.financial_reconciliation(spark, folder).where(
        "anomaly_amount_mismatch"
    )
    assert_same_rows(
        mismatches.select("order_id", "amount_difference"), [("c", Decimal("0.02"))]
    )


def test_flags_orders_with_over_15_items_or_over_10_payments(spark, source):
    folder = source(
        shop_orders=[order("at"), order("over"), order("bare")],
        order_items=make_items("at", *[1] * 15) + make_items("over", *[1] * 16),
        order_payments=make_payments("at", *[1] * 10)
        + make_payments("over", *[1] * 11),
    )
    flags = (
        "anomaly_many_items",
        "anomaly_many_payments",
        "anomaly_delivered_no_payment",
    )
    assert_same_rows(
        jobs.financial_reconciliation(spark, folder).select("order_id", *flags),
        [
            ("at", False, False, False),
            ("over", True, True, False),
            ("bare", False, False, True),
        ],
    )


def test_drops_all_payments_with_duplicate_keys(spark, source):
    folder = source(order_payments=make_payments("a", 5) * 2 + make_payments("b", -1))
    assert_same_rows(jobs.clean_payments(spark, folder).select("order_id"), [("b",)])
    assert jobs.payment_anomalies(spark, folder).where("is_suspicious").isEmpty()


def test_only_shipped_orders_without_items_are_corrupt(spark, source, output):
    folder = source(
        shop_orders=[
            order("corrupt", status="shipped"),
            order("canceled", status="canceled"),
            order("gift"),
        ],
        order_items=make_items("gift", 5),
        order_payments=[
            *make_payments("corrupt", 1, payment_type="not_defined"),
            *make_payments(
                "canceled", 1, payment_type="not_defined", payment_installments=0
            ),
            *make_payments(
                "orphan", 1, payment_type="credit_card", payment_installments=0
            ),
        ],
    )
    orders = jobs.advanced_financial_cleaning(spark, folder, output)
    assert_same_rows(
        orders.select("order_id", "gift_reason"),
        [("canceled", None), ("gift", "acquisition_marketing")],
    )
    prepared = Store(spark, output).section("prepared")
    assert_same_rows(
        prepared.read("payments").select(
            "order_id", "payment_type", "payment_installments"
        ),
        [("canceled", "voucher", 0), ("orphan", "credit_card", 1)],
    )
    assert_same_rows(
        prepared.read("order_items").select("icms_value", "is_gift_item"),
        [(Decimal("0.00"), False)],
    )
    assert_matches_definition(
        prepared.read("report"), "advanced_cleaning_report", folder
    )


def test_allocates_tax_equally_when_all_prices_are_zero_or_null(spark, source):
    folder = source(
        order_items=make_items("o", 0, None, 0), order_payments=make_payments("o", 1)
    )
    allocations = jobs.item_tax_allocation(spark, folder).select("icms_value")
    assert_same_rows(
        allocations, [(Decimal("0.33"),), (Decimal("0.33"),), (Decimal("0.34"),)]
    )
