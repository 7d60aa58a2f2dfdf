"""The end-to-end pipeline from raw tables to customer reports.

Steps exchange data only through the output directory, and each overwrites its own tables. They are therefore
idempotent: any step can be rerun, or resumed by a new application, without losing or duplicating rows.
"""

import logging
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import MONEY, money_sum_or_zero
from marketmill.operators.finance import Ledger
from marketmill.operators.joins import union_all
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    PURCHASED_AT,
    with_unique_customer_id,
)
from marketmill.operators.products import translate_categories
from marketmill.operators.reviews import clean_reviews
from marketmill.operators.spending import payment_details, customer_payment_totals
from marketmill.plans.accounting.jobs import LEDGER_TABLES, write_prepared_ledger
from marketmill.plans.cleaning.jobs import write_cleaned_tables
from marketmill.plans.customers.jobs import (
    write_order_intervals,
    write_payment_details,
    write_payment_rank,
)
from marketmill.plans.locations.jobs import (
    write_enriched_customers,
    write_enriched_sellers,
    write_zip_reference,
)
from marketmill.plans.quality.jobs import write_quality_report
from marketmill.runtime import on_demand
from marketmill.sources import files
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store
from marketmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ZIP_REFERENCE = "zip_code_reference"
REPORTS = ("customer_payment_rank", "order_payment_details", "customer_order_intervals")

AMOUNT_COLUMNS = {
    "order_items": "price",
    "payments": "payment_value",
    "customer_payment_rank": "total_payment_amount",
    "order_payment_details": "order_payment_amount",
}


class StepFailed(RuntimeError):
    """Raised when a pipeline step fails. Holds the step name, with the original exception chained as the cause."""

    def __init__(self, step: str):
        super().__init__(f"step {step} failed")
        self.step = step


class FullRun:
    """A single pipeline run from a directory of raw tables to an output directory."""

    def __init__(self, raw: RawTables, store: Store, blocked: Sequence[str]):
        self.raw = raw
        self.store = store
        self.blocked = blocked
        self.warehouse = Warehouse(store)

    def steps(self) -> dict[str, Callable[[], object]]:
        raw = self.raw
        store = self.store
        warehouse = self.warehouse

        @on_demand
        def get_orders() -> DataFrame:
            """Return warehouse orders with their unique customer ids, joined once for all three reports."""
            return with_unique_customer_id(
                warehouse["orders"], warehouse["customers"]
            ).select(UNIQUE_CUSTOMER_ID, "order_id", PURCHASED_AT)

        def get_payments_and_orders() -> tuple[DataFrame, DataFrame]:
            return warehouse["payments"], get_orders()

        return {
            "read_inputs": self._read_inputs,
            "data_quality_report": lambda: write_quality_report(dict(raw), store),
            "clean_raw_tables": lambda: write_cleaned_tables(
                dict(raw), store, self.blocked
            ),
            "zip_code_reference": lambda: write_zip_reference(raw.geolocation, store),
            "enrich_customers": lambda: write_enriched_customers(
                raw.customers, store.read(ZIP_REFERENCE), store
            ),
            "enrich_sellers": lambda: write_enriched_sellers(
                raw.sellers, store.read(ZIP_REFERENCE), store
            ),
            "products_with_translations": self._translate_products,
            "clean_reviews": lambda: store.write(
                "clean_reviews", clean_reviews(store.read("cleaned/order_reviews"))
            ),
            "advanced_financial_cleaning": lambda: write_prepared_ledger(
                Ledger.of(raw), store
            ),
            "warehouse_load": self._load_warehouse,
            "customer_payment_rank": lambda: write_payment_rank(
                customer_payment_totals(*get_payments_and_orders()), store
            ),
            "order_payment_details": lambda: write_payment_details(
                payment_details(*get_payments_and_orders()), store
            ),
            "customer_order_intervals": lambda: write_order_intervals(
                get_orders(), store
            ),
        }

    def execute(self, run_id: str | None = None) -> None:
        """Run the steps in order. With a `run_id`, write a completion marker per step and skip completed steps."""
        for name, step in self.steps().items():
            marker = run_id and self.store.path(
                f"_runs/run-{quote(run_id, safe='')}/{name}"
            )
            if marker and files.exists(self.store.spark, marker):
                logger.info("step %s is already done", name)
                continue
            logger.info("step %s", name)
            try:
                step()
            except Exception as error:
                raise StepFailed(name) from error
            if marker:
                files.touch(self.store.spark, marker)

    def control_totals(self) -> DataFrame:
        """Read back each output and return its row count and, if it has a monetary column, its total amount."""

        def compute_totals(name: str, df: DataFrame) -> DataFrame:
            amount = (
                money_sum_or_zero(AMOUNT_COLUMNS[name])
                if name in AMOUNT_COLUMNS
                else F.lit(None).cast(MONEY)
            )
            return df.agg(
                *alias_columns(
                    output_name=F.lit(name), row_count=F.count("*"), total_amount=amount
                )
            )

        outputs = {
            name: self.store.read(name) for name in (ZIP_REFERENCE, *REPORTS)
        } | self.warehouse.tables()
        return union_all(compute_totals(name, df) for name, df in outputs.items())

    def _read_inputs(self) -> None:
        self.raw.read_all()
        if self.raw.parsing_reports:
            self.store.write("csv_parsing_report", union_all(self.raw.parsing_reports))

    def _translate_products(self) -> None:
        cleaned = self.store.section("cleaned")
        translated = translate_categories(
            cleaned.read("products"), cleaned.read("category_translation")
        )
        self.store.write("products_with_translations", translated)

    def _load_warehouse(self) -> None:
        tables = {
            "customers": self.store.read("enriched_customers"),
            "sellers": self.store.read("enriched_sellers"),
            "products": self.store.read("products_with_translations"),
            **{
                name: self.store.section("prepared").read(name)
                for name in LEDGER_TABLES
            },
            "reviews": self.store.read("clean_reviews"),
        }
        self.store.write("warehouse_load_report", self.warehouse.load(tables, self.raw))
