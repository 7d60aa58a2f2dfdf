"""Jobs for the finance team."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators import finance, tax
from marketmill.operators.finance import Ledger
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store

LEDGER_TABLES = ("orders", "order_items", "payments")


def financial_reconciliation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile each order's items with its payments and write the result under reconciliation/.

    Also writes the cleaned items and payments, critical orders, suspicious payments and a quality report.
    """
    ledger = Ledger.of(RawTables(spark, source))
    store = Store(spark, output).section("reconciliation")
    reconciled = _write_ledger(finance.check_ledger(ledger), store)
    store.write_all(
        {
            "critical_orders": lambda: finance.find_critical_orders(reconciled.orders),
            "suspicious_payments": lambda: finance.flag_payment_anomalies(
                ledger.payments
            ).where("is_suspicious"),
            "financial_quality_report": lambda: finance.build_financial_report(
                ledger, reconciled
            ),
        }
    )
    return reconciled.orders


def advanced_financial_cleaning(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drop corrupt orders, flag gifts and fragmented payments, correct payments, and write them under prepared/."""
    return write_prepared_ledger(
        Ledger.of(RawTables(spark, source)), Store(spark, output)
    ).orders


def write_prepared_ledger(ledger: Ledger, store: Store) -> Ledger:
    preprocessor = finance.LedgerPreprocessor(ledger)
    prepared_store = store.section("prepared")
    prepared_ledger = _write_ledger(preprocessor.ledger(), prepared_store)
    prepared_store.write("report", preprocessor.report(prepared_ledger.orders))
    return prepared_ledger


def advanced_cleaning_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the orders and payments that warehouse preprocessing would drop, correct or flag."""
    preprocessor = finance.LedgerPreprocessor(Ledger.of(RawTables(spark, source)))
    return preprocessor.report(preprocessor.ledger().orders)


def payment_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag zero, negative, zero-installment and undefined payments, and mark the suspicious ones."""
    return finance.flag_payment_anomalies(RawTables(spark, source).payments)


def clean_payments(spark: SparkSession, source: str) -> DataFrame:
    """Drop payments with duplicate keys, correct the rest, and retain their anomaly flags."""
    return finance.clean_payments(RawTables(spark, source).payments)


def critical_orders(
    spark: SparkSession, source: str, *, over: int = 50, n: int = 5
) -> DataFrame:
    """List orders delivered without payment and those with the largest item-to-payment discrepancies."""
    return finance.find_critical_orders(
        finance.reconcile_orders(Ledger.of(RawTables(spark, source))), over, n
    )


def financial_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Return a single row of financial data quality metrics for the raw tables."""
    ledger = Ledger.of(RawTables(spark, source))
    return finance.build_financial_report(ledger, finance.check_ledger(ledger))


def estimate_order_tax(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each order's sales tax as the amount paid in excess of price and freight."""
    raw = RawTables(spark, source)
    return tax.estimate_tax(raw.order_items, raw.payments)


def item_tax_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each order's estimated tax to its line items pro rata by price, preserving the exact total."""
    raw = RawTables(spark, source)
    return tax.allocate_tax(raw.order_items, raw.payments)


def _write_ledger(ledger: Ledger, store: Store) -> Ledger:
    return Ledger(
        *store.write_all(dict(zip(LEDGER_TABLES, ledger, strict=True))).values()
    )
