"""Bring a loaded warehouse up to date with later deliveries.

What has been delivered so far is kept by key. For the orders, customers and reviews that a run touches, raw and
delivered rows are put together and go through the same operators as in a full load. The outcome therefore depends
only on which records have arrived, not on their order or on how they were split into runs.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.duplicates import select_rows_to_upsert
from marketmill.operators.finance import Ledger, LedgerPreprocessor
from marketmill.operators.geography import build_area_lookup, enrich_customers
from marketmill.operators.joins import is_broadcastable, lookup, union_all
from marketmill.operators.reviews import clean_reviews
from marketmill.plans.deliveries.jobs import RECORD_KEY
from marketmill.runtime import checkpoint, run_concurrently
from marketmill.sources.csv_records import parse_records
from marketmill.sources.raw import RawTables
from marketmill.sources.schemas import RAW_SCHEMAS, WAREHOUSE_TABLES
from marketmill.sources.warehouse import UPDATE_KEYS, Warehouse


class FeedSpec(NamedTuple):
    """A file name, the values that its records must have, and whether one `replaces` its key's row or is added."""

    file_name: str
    required: tuple[str, ...]
    replaces: bool


FEED_SPECS = {
    "orders": FeedSpec("orders.csv", ("order_id", "customer_id"), replaces=True),
    "customers": FeedSpec(
        "customers.csv", ("customer_id", "customer_unique_id"), replaces=True
    ),
    "payments": FeedSpec(
        "order_payments.csv", ("order_id", "payment_sequential"), replaces=False
    ),
    "reviews": FeedSpec("order_reviews.csv", ("review_id",), replaces=False),
}


class _Keys:
    """Distinct values of one column, for picking rows out of large tables without shuffling them if they are few."""

    def __init__(self, values: DataFrame):
        self.values = checkpoint(values.distinct())
        self._are_few = is_broadcastable(self.values)

    def rows_in(self, table: DataFrame) -> DataFrame:
        return lookup(
            table,
            self.values,
            self.values.columns,
            "left_semi",
            broadcast=self._are_few,
        )


class _Delivered:
    """All rows delivered for one table, once this run's `records` have been added to them."""

    def __init__(
        self, name: str, warehouse: Warehouse, raw: RawTables, records: DataFrame
    ):
        kind = FEED_SPECS[name]
        raw_name = WAREHOUSE_TABLES[name].raw_name
        self._raw = raw[raw_name]
        self._key = UPDATE_KEYS[name]
        self._replaces = kind.replaces
        arrived, malformed = parse_records(
            records, kind.file_name, RAW_SCHEMAS[raw_name], kind.required
        )
        self.malformed = malformed.withColumn("table_name", F.lit(name))

        columns = self._raw.columns
        self._table = warehouse.keyed_table(
            f"delivered_{name}", [self._key] if kind.replaces else columns, self._key
        )
        if kind.replaces:
            arrived = arrived.select(*columns, "arrival")
            stored = self._table.read(near=arrived)
            changes = select_rows_to_upsert(
                arrived,
                arrived.limit(0) if stored is None else stored,
                self._key,
                "arrival",
            )
        else:
            changes = arrived.select(*columns).distinct()
        self.touched = self._table.commit(warehouse.state.updates, changes).select(
            self._key
        )

    def with_raw_rows(self, keys: _Keys) -> DataFrame:
        """The rows with these keys, as the raw table would have them after all deliveries."""
        delivered = keys.rows_in(self._table.read(near=keys.values)).select(
            *self._raw.columns
        )
        original = keys.rows_in(self._raw)
        if self._replaces:
            original = original.join(delivered, self._key, "left_anti")
        return checkpoint(original.unionByName(delivered))


def apply_incremental_updates(
    warehouse: Warehouse, raw: RawTables, records: DataFrame
) -> DataFrame:
    """Update a warehouse that was loaded from `raw`, and return all records quarantined since that load."""
    spark = warehouse.spark
    intakes = {
        name: partial(_Delivered, name, warehouse, raw, records) for name in FEED_SPECS
    }
    delivered = run_concurrently(spark, intakes)

    def ledger() -> dict:
        orders = delivered["orders"]
        payments = delivered["payments"]
        keys = _Keys(orders.touched.unionByName(payments.touched))
        rows = Ledger(
            orders.with_raw_rows(keys),
            keys.rows_in(raw.order_items),
            payments.with_raw_rows(keys),
        )
        prepared = LedgerPreprocessor(rows).ledger()
        return {
            "orders": (keys.values, prepared.orders),
            "payments": (keys.values, prepared.payments),
        }

    def customers() -> dict:
        keys = _Keys(delivered["customers"].touched)
        rows = delivered["customers"].with_raw_rows(keys)
        prefixes = _Keys(
            rows.select(
                F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix")
            )
        )
        return {
            "customers": (
                keys.values,
                enrich_customers(
                    rows, build_area_lookup(prefixes.rows_in(raw.geolocation))
                ),
            )
        }

    def reviews() -> dict:
        keys = _Keys(delivered["reviews"].touched)
        return {
            "reviews": (
                keys.values,
                clean_reviews(delivered["reviews"].with_raw_rows(keys)),
            )
        }

    groups = run_concurrently(
        spark, {build.__name__: build for build in (ledger, customers, reviews)}
    )
    malformed = union_all(table.malformed for table in delivered.values())
    quarantine = warehouse.store.add(
        f"quarantined_records/load={warehouse.state.load}", malformed, RECORD_KEY
    )
    warehouse.update(
        {
            name: change
            for changes in groups.values()
            for name, change in changes.items()
        }
    )
    return quarantine
