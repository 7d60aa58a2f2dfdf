"""State tables for each stream and the logic that updates them per micro-batch."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import first_row, flag, alias_columns
from marketmill.functions.dates import day_of
from marketmill.functions.numbers import MONEY, money_sum, most_frequent
from marketmill.operators import geography, reviews
from marketmill.operators.finance import (
    TOLERANCE,
    order_item_totals,
    order_payment_totals,
)
from marketmill.operators.geography import AREA_KEY
from marketmill.operators.joins import lookup
from marketmill.operators.orders import PURCHASED_AT, filter_dated_orders, is_valid
from marketmill.runtime import checkpoint
from marketmill.sources.keyed_table import TOMBSTONE, KeyedTable
from marketmill.sources.store import Store
from marketmill.streaming.batches import upsert_totals


class DailyRevenue:
    """Maintain the item count and revenue per purchase date for valid orders.

    Purchase dates are indexed by order ID so that each batch can look up its orders without a full scan. The index
    is built once per `orders_version`.
    """

    def __init__(self, store: Store, orders: DataFrame, orders_version: str):
        self.table = KeyedTable(store.section("days"), ["purchase_date"])
        self.order_days = KeyedTable(
            store.section(f"order_days/{orders_version}"), ["order_id"]
        )
        order_dates = (
            filter_dated_orders(orders)
            .where(is_valid())
            .select("order_id", day_of(PURCHASED_AT).alias("purchase_date"))
        )
        self.order_days.commit(0, order_dates)

    def apply(self, items: DataFrame, version: int) -> None:
        order_totals = items.groupBy("order_id").agg(
            *alias_columns(item_count=F.count("*"), daily_revenue=money_sum("price"))
        )
        order_totals = checkpoint(order_totals)
        sales = (
            self.order_days.read(near=order_totals)
            .join(order_totals, "order_id")
            .drop("order_id")
        )
        upsert_totals(self.table, version, sales, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("purchase_date").agg(
            *alias_columns(
                item_count=F.sum("item_count"), daily_revenue=money_sum("daily_revenue")
            )
        )


class ZipReference:
    """Maintain the canonical city name, centroid and data quality tier for each area.

    New samples can change the most frequent spelling, so totals are stored per spelling and used to recompute the
    areas affected by each batch.
    """

    def __init__(self, store: Store):
        self.spellings = KeyedTable(
            store.section("spellings"), [*AREA_KEY, "city"], bucket_by=AREA_KEY
        )
        self.table = KeyedTable(store.section("areas"), AREA_KEY)

    def apply(self, geolocation: DataFrame, version: int) -> None:
        samples = geography.select_located_samples(geolocation).withColumn(
            "samples", F.lit(1)
        )
        affected_keys = (
            upsert_totals(self.spellings, version, samples, self._merge)
            .select(*AREA_KEY)
            .distinct()
        )
        sample_count = F.sum("samples")
        areas = (
            lookup(
                self.spellings.read(before=version + 1, near=affected_keys),
                affected_keys,
                AREA_KEY,
                "left_semi",
            )
            .groupBy(*AREA_KEY)
            .agg(
                *alias_columns(
                    canonical_city_name=most_frequent("city", "samples"),
                    avg_latitude=F.sum("latitude") / sample_count,
                    avg_longitude=F.sum("longitude") / sample_count,
                    coordinate_samples=sample_count,
                    city_name_variations=F.count("city"),
                    data_quality=geography.quality_tier(sample_count),
                )
            )
        )
        self.table.commit(version, areas)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("latitude", "longitude", "samples")
        )
        return df.groupBy(*AREA_KEY, "city").agg(*sums)


class Reviews:
    """Deduplicate reviews by ID, keeping the preferred row and an occurrence count. Quarantine invalid scores."""

    def __init__(self, store: Store):
        self.table = KeyedTable(store.section("reviews"), ["review_id"])
        self.quarantine = store.section("quarantine")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        is_invalid = flag(~reviews.has_valid_score())
        self.quarantine.write(
            f"version={version}",
            batch_df.where(is_invalid).withColumn("reason", F.lit("score_range")),
        )
        valid_df = reviews.fill_comments(batch_df.where(~is_invalid)).withColumn(
            "times_seen", F.lit(1)
        )
        upsert_totals(self.table, version, valid_df, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        aggregations = alias_columns(
            row=first_row(reviews.PREFERENCE), times_seen=F.sum("times_seen")
        )
        return (
            df.groupBy("review_id")
            .agg(*aggregations)
            .select("*", "row.*")
            .select(*df.columns)
        )


class PaymentMismatches:
    """Track orders whose cumulative payments differ from their item total by more than the tolerance.

    Version 0 initialises every order as unpaid. Balances are stored for all orders because a later payment can
    turn a reconciled order into a mismatch.
    """

    def __init__(
        self,
        store: Store,
        orders: DataFrame,
        items: DataFrame,
        tolerance: Decimal = TOLERANCE,
    ):
        self.balances = KeyedTable(store.section("balances"), ["order_id"])
        self.table = KeyedTable(store.section("mismatches"), ["order_id"])
        self.tolerance = tolerance
        initial_balances = orders.join(
            order_item_totals(items), "order_id", "left"
        ).select(
            "order_id",
            *alias_columns(
                item_total=F.zeroifnull("order_total"),
                payment_count=F.lit(0).cast("bigint"),
                payment_total=F.lit(0).cast(MONEY),
            ),
        )
        self._commit(0, initial_balances)

    def apply(self, payments: DataFrame, version: int) -> None:
        batch_totals = order_payment_totals(payments).select(
            "order_id",
            *alias_columns(
                new_count=F.col("payment_count"), new_total=F.col("payment_total")
            ),
        )
        batch_totals = checkpoint(batch_totals)
        affected_balances = self.balances.read(before=version, near=batch_totals).join(
            batch_totals, "order_id"
        )
        running_totals = alias_columns(
            payment_count=F.col("payment_count") + F.col("new_count"),
            payment_total=(F.col("payment_total") + F.col("new_total")).cast(MONEY),
        )
        self._commit(
            version, affected_balances.select("order_id", "item_total", *running_totals)
        )

    def _commit(self, version: int, updates: DataFrame) -> None:
        balance = (F.col("payment_total") - F.col("item_total")).cast(MONEY)
        committed = self.balances.commit(version, updates)
        self.table.commit(
            version,
            committed.withColumns(
                {"balance": balance, TOMBSTONE: F.abs(balance) <= self.tolerance}
            ),
        )
