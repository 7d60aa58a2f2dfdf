"""Fulfilment metrics: the order fact table, seller performance, and delivery performance by distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.dates import elapsed_days, month_start, elapsed_whole_days
from marketmill.functions.geometry import distance_km
from marketmill.functions.numbers import money_sum
from marketmill.operators.finance import Ledger, order_item_totals, order_payment_totals
from marketmill.operators.geography import AREA_KEY
from marketmill.operators.joins import lookup
from marketmill.operators.orders import (
    DELIVERED_AT,
    UNIQUE_CUSTOMER_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    has_status,
    is_late,
    is_valid,
    was_delivered_late,
)
from marketmill.operators.reviews import order_scores

UNKNOWN_DISTANCE = -1


def build_order_facts(
    ledger: Ledger, reviews: DataFrame, standardized_customers: DataFrame
) -> DataFrame:
    """Return one row per order with its customer, location, amounts, delivery outcome and mean review score."""
    orders = (
        ledger.orders.join(order_item_totals(ledger.items), "order_id", "left")
        .join(order_payment_totals(ledger.payments), "order_id", "left")
        .join(order_scores(reviews), "order_id", "left")
    )
    return lookup(orders, standardized_customers, "customer_id").select(
        "order_id",
        "order_status",
        month_start(PURCHASED_AT).alias("purchase_month"),
        UNIQUE_CUSTOMER_ID,
        "customer_state",
        "standardized_city_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("item_count", "total_price", "total_freight", "payment_total")
        ),
        elapsed_whole_days(PURCHASED_AT, DELIVERED_AT).alias("transit_days"),
        is_late().alias("is_late"),
        F.try_divide("score_total", "review_count").alias("review_score"),
    )


def build_seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate valid orders, revenue, late deliveries and reviews for every seller.

    A multi-seller order counts toward each of its sellers.
    """
    outcomes = (
        orders.where(is_valid())
        .select("order_id", was_delivered_late().alias("late"))
        .join(order_scores(reviews), "order_id", "left")
    )
    seller_orders = items.groupBy("order_id", "seller_id").agg(
        *alias_columns(item_count=F.count("*"), revenue=money_sum("price"))
    )
    metrics = {
        "order_count": F.count("*"),
        "item_count": F.sum("item_count"),
        "revenue": money_sum("revenue"),
        "late_orders": F.count_if("late"),
        "review_count": F.sum("review_count"),
    }
    totals = (
        lookup(seller_orders, outcomes, "order_id", "inner")
        .groupBy("seller_id")
        .agg(*alias_columns(**metrics, score_total=F.sum("score_total")))
    )
    return sellers.join(totals, "seller_id", "left").select(
        "seller_id",
        *(F.zeroifnull(name).alias(name) for name in metrics),
        F.try_divide("score_total", "review_count").alias("avg_review_score"),
    )


def delivery_by_distance(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    areas: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate shipment count, late count and mean transit time by distance band between seller and customer areas.

    A shipment is one seller's part of a delivered order. It is assigned to band -1 if either location is unknown.
    """
    centroids = areas.select(*AREA_KEY, "avg_latitude", "avg_longitude")

    def geocode(df: DataFrame, role: str) -> DataFrame:
        keyed = df.select(
            f"{role}_id", *(F.col(f"{role}_{name}").alias(name) for name in AREA_KEY)
        )
        return (
            lookup(keyed, centroids, AREA_KEY, "inner")
            .drop(*AREA_KEY)
            .toDF(f"{role}_id", f"{role}_lat", f"{role}_lng")
        )

    deliveries = (
        orders.where(has_status("delivered"))
        .dropna(subset=[PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT])
        .select(
            "order_id",
            "customer_id",
            *alias_columns(
                late=is_late(), transit_days=elapsed_days(PURCHASED_AT, DELIVERED_AT)
            ),
        )
    )
    shipments = lookup(
        items.select("order_id", "seller_id").dropna().distinct(),
        deliveries,
        "order_id",
        "inner",
    )
    shipments = lookup(shipments, geocode(customers, "customer"), "customer_id")
    shipments = lookup(shipments, geocode(sellers, "seller"), "seller_id")

    distance = distance_km(
        *map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
    )
    band = F.coalesce(
        (F.floor(distance / band_km) * band_km).cast("int"), F.lit(UNKNOWN_DISTANCE)
    )
    return shipments.groupBy(band.alias("band_start_km")).agg(
        *alias_columns(
            shipment_count=F.count("*"),
            late_count=F.count_if("late"),
            avg_transit_days=F.avg("transit_days"),
        )
    )
