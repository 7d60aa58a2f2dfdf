"""Repeat purchase intervals.

The functions take orders of any status with their unique customer id (see `orders.with_unique_customer_id`).
A gap is the number of whole 24-hour periods since the same customer's previous order.

Several reports aggregate the intervals per customer. To avoid recomputing that, pass the result of
`compute_purchase_cadence` as `rhythm`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.dates import month_start, elapsed_whole_days
from marketmill.functions.numbers import most_frequent, percent, total
from marketmill.operators.distributions import histogram, measurements
from marketmill.operators.joins import union_all
from marketmill.operators.ordering import with_lag, with_top_flags
from marketmill.operators.orders import (
    UNIQUE_CUSTOMER_ID,
    PURCHASED_AT,
    filter_dated_orders,
)
from marketmill.operators.spending import SPEND
from marketmill.runtime import checkpoint

GAP_COLUMN = "days_between_orders"

# The bands overlap. "same_day" means less than 24 hours apart, not the same date.
GAP_BANDS = {
    "same_day": f"{GAP_COLUMN} = 0",
    "very_short": f"{GAP_COLUMN} <= 1",
    "very_long": f"{GAP_COLUMN} >= 365",
}


def order_intervals(orders: DataFrame) -> DataFrame:
    """Return each order with the customer's previous order time and gap, sorted by customer and time, nulls last."""
    columns = [UNIQUE_CUSTOMER_ID, "order_id", PURCHASED_AT]
    lagged = with_lag(
        # Skip a redundant select, which would cause a checkpointed input to be materialized again.
        orders if orders.columns == columns else orders.select(*columns),
        PURCHASED_AT,
        "previous_order_timestamp",
        order_by=[PURCHASED_AT, "order_id"],
        partition_by=[UNIQUE_CUSTOMER_ID],
    )
    return lagged.withColumn(
        GAP_COLUMN, elapsed_whole_days("previous_order_timestamp", PURCHASED_AT)
    )


def compute_purchase_cadence(intervals: DataFrame) -> DataFrame:
    """Compute each customer's order count, gap count, and the mean and sample variance of the gaps.

    Mean and variance each use exact integer sums and a single division, so equal cadences give identical doubles.
    """
    gap = F.col(GAP_COLUMN).cast("bigint")
    gap_count, gap_sum = F.count(gap), F.sum(gap)
    decimal_count = gap_count.cast("decimal(18,0)")
    variance_numerator = decimal_count * F.sum(gap * gap) - gap_sum * gap_sum
    return intervals.groupBy(UNIQUE_CUSTOMER_ID).agg(
        *alias_columns(
            order_count=F.count("*"),
            gap_count=gap_count,
            gap_days=gap_sum,
            avg_interval=F.try_divide(gap_sum, gap_count),
            interval_variance=F.try_divide(
                variance_numerator.cast("double"),
                (decimal_count * (gap_count - 1)).cast("double"),
            ),
        )
    )


def _get_or_compute_cadence(
    intervals: DataFrame, cadence: DataFrame | None
) -> DataFrame:
    return compute_purchase_cadence(intervals) if cadence is None else cadence


def interval_summary(
    intervals: DataFrame, *, rhythm: DataFrame | None = None
) -> DataFrame:
    """Return one row with the repeat customer count, mean gaps and the customer with the most orders."""
    return _get_or_compute_cadence(intervals, rhythm).agg(
        *alias_columns(
            order_count=total("order_count"),
            customer_count=F.count("*"),
            repeat_customers=F.count("avg_interval"),
            mean_gap_days=F.try_divide(F.sum("gap_days"), F.sum("gap_count")),
            mean_customer_gap_days=F.avg("avg_interval"),
            repeat_order_pct=percent(F.sum("gap_count"), F.sum("order_count")),
            top_customer=most_frequent(UNIQUE_CUSTOMER_ID, "order_count"),
            top_customer_orders=F.max("order_count"),
        )
    )


def repeat_customers(
    intervals: DataFrame,
    min_orders: int = 2,
    n: int = 10,
    *,
    rhythm: DataFrame | None = None,
) -> DataFrame:
    """Return each repeat customer's purchase cadence.

    Flags the top `n` by order count, and the top and bottom `n` by mean gap and by gap variance.
    """
    rankings = {
        "top_by_count": ("order_count", F.desc_nulls_last),
        "shortest_gap": ("avg_interval", F.asc_nulls_last),
        "longest_gap": ("avg_interval", F.desc_nulls_last),
        "most_regular": ("interval_variance", F.asc_nulls_last),
        "least_regular": ("interval_variance", F.desc_nulls_last),
    }
    customers = (
        _get_or_compute_cadence(intervals, rhythm)
        .where(F.col("order_count") >= min_orders)
        .drop("gap_count", "gap_days")
    )
    sort_orders = {
        name: direction(measure) for name, (measure, direction) in rankings.items()
    }
    return with_top_flags(
        checkpoint(customers), sort_orders, UNIQUE_CUSTOMER_ID, n
    ).withColumns(
        {
            name: F.col(name) & F.isnotnull(measure)
            for name, (measure, _) in rankings.items()
        }
    )


def interval_bands(intervals: DataFrame) -> DataFrame:
    """Count orders and distinct customers in each of the GAP_BANDS, including empty bands."""
    counts_by_customer = (
        intervals.where(" OR ".join(GAP_BANDS.values()))
        .groupBy(UNIQUE_CUSTOMER_ID)
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(band)
                for band, condition in GAP_BANDS.items()
            )
        )
    )
    bands = (
        F.struct(
            *alias_columns(
                band=F.lit(band),
                order_count=total(band),
                customer_count=F.count_if(F.col(band) > 0),
            )
        )
        for band in GAP_BANDS
    )
    return counts_by_customer.agg(F.array(*bands).alias("bands")).select(
        F.inline("bands")
    )


def zero_gap_orders(intervals: DataFrame) -> DataFrame:
    return intervals.where(GAP_BANDS["same_day"]).select(
        UNIQUE_CUSTOMER_ID, "order_id", PURCHASED_AT
    )


def monthly_repeat_orders(
    orders: DataFrame, *, intervals: DataFrame | None = None
) -> DataFrame:
    """Count total orders and repeat orders (any after a customer's first) per month.

    This does not require sorting the orders. Passing precomputed `intervals` also avoids a shuffle by customer.
    """
    if intervals is not None:
        counts = alias_columns(
            order_count=F.count("*"),
            repeat_order_count=F.count("previous_order_timestamp"),
        )
        return (
            filter_dated_orders(intervals)
            .groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
            .agg(*counts)
        )
    is_first_month = F.col("purchase_month") == F.min("purchase_month").over(
        Window.partitionBy(UNIQUE_CUSTOMER_ID)
    )
    return (
        filter_dated_orders(orders)
        .groupBy(UNIQUE_CUSTOMER_ID, month_start(PURCHASED_AT).alias("purchase_month"))
        .count()
        .withColumn("repeats", F.col("count") - is_first_month.cast("int"))
        .groupBy("purchase_month")
        .agg(
            *alias_columns(
                order_count=F.sum("count"), repeat_order_count=F.sum("repeats")
            )
        )
    )


def customer_histograms(
    totals: DataFrame,
    intervals: DataFrame,
    bins: int = 50,
    order_bins: int = 20,
    *,
    rhythm: DataFrame | None = None,
) -> DataFrame:
    """Compute histograms of `spend` and `order_count` per customer and of `gap_days` per repeat order."""
    intervals = checkpoint(intervals)
    measures = {
        "spend": checkpoint(totals.select(SPEND)),
        "order_count": checkpoint(
            _get_or_compute_cadence(intervals, rhythm).select("order_count")
        ),
        "gap_days": intervals.select(GAP_COLUMN),
    }
    values = union_all(
        measurements(df, df.columns).withColumn("measure", F.lit(name))
        for name, df in measures.items()
    )
    bin_count = F.when(F.col("measure") == "order_count", order_bins).otherwise(bins)
    return histogram(values, ["measure"], bin_count)
