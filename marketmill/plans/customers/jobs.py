"""Jobs that analyse unique customers across all their customer records, including orders of any status.

`source` is a raw table directory or the output directory of a warehouse load, in which case only loaded rows are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators import intervals, spending
from marketmill.operators.distributions import density_curve
from marketmill.operators.orders import UNIQUE_CUSTOMER_ID, with_unique_customer_id
from marketmill.runtime import checkpoint
from marketmill.sources.raw import ShopTables
from marketmill.sources.store import Store
from marketmill.sources.warehouse import load_report_tables


def customer_payment_rank(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank unique customers by total amount paid and export the ranking as CSV."""
    return write_payment_rank(
        _build_payment_totals(load_report_tables(spark, source)), Store(spark, output)
    )


def write_payment_rank(totals: DataFrame, store: Store) -> DataFrame:
    return store.write_with_report(
        "customer_payment_rank",
        spending.customer_payment_rank(totals),
        spending.ranking_report,
        export=lambda df: df.orderBy("payment_rank", UNIQUE_CUSTOMER_ID),
    )


def order_payment_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate payments by unique customer, order and payment type, add the customer's mean, and export as CSV."""
    return write_payment_details(
        _build_payment_details(load_report_tables(spark, source)), Store(spark, output)
    )


def write_payment_details(details: DataFrame, store: Store) -> DataFrame:
    return store.write_with_report(
        "order_payment_details",
        spending.with_customer_mean(details),
        spending.details_report,
        export=lambda df: df.orderBy(UNIQUE_CUSTOMER_ID, "order_id", "payment_type"),
    )


def customer_order_intervals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the intervals between each unique customer's consecutive orders and export them as CSV."""
    tables = load_report_tables(spark, source)
    return write_order_intervals(
        with_unique_customer_id(tables.orders, tables.customers), Store(spark, output)
    )


def write_order_intervals(orders: DataFrame, store: Store) -> DataFrame:
    # Checkpointing preserves the sort order from the interval calculation, so the export needs no extra sort.
    sorted_df = checkpoint(intervals.order_intervals(orders))
    return store.write_with_report(
        "customer_order_intervals",
        sorted_df,
        intervals.interval_summary,
        lambda _: sorted_df,
    )


def spend_pareto(
    spark: SparkSession, source: str, output: str | None = None, *, share: int = 80
) -> DataFrame:
    """Compute cumulative payment share by descending spend and report who accounts for `share` percent of the total."""
    shares = spending.cumulative_share(
        _build_payment_totals(load_report_tables(spark, source)), share
    )
    return Store(spark, output).write_with_report(
        "spend_pareto", shares, lambda df: spending.pareto_report(df, share)
    )


def payment_overview(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise payments per unique customer in one row and write the customers whose total is zero."""
    customer_stats = checkpoint(
        spending.customer_payment_stats(
            _build_payment_details(load_report_tables(spark, source))
        )
    )
    Store(spark, output).write("zero_payers", spending.zero_payers(customer_stats))
    return spending.payment_overview(customer_stats)


def rank_decile_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary and box plot statistics of spend for each decile of the payment ranking."""
    return spending.rank_decile_stats(
        _build_payment_totals(load_report_tables(spark, source))
    ).orderBy("rank_decile")


def spend_density_curve(
    spark: SparkSession, source: str, *, points: int = 200
) -> DataFrame:
    """Estimate the probability density of spend per unique customer."""
    return density_curve(
        _build_payment_totals(load_report_tables(spark, source)), spending.SPEND, points
    ).orderBy("point")


def customer_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Bin unique customers by total spend and by order count, and repeat orders by order interval."""
    tables = load_report_tables(spark, source)
    return intervals.customer_histograms(
        _build_payment_totals(tables), _build_order_intervals(tables)
    ).orderBy("measure", "bin")


def payment_method_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compare payment types by number of orders, total amount and mean amount per order."""
    return spending.payment_method_summary(
        _build_payment_details(load_report_tables(spark, source))
    ).orderBy(F.desc("total_amount"))


def payment_method_diversity(spark: SparkSession, source: str) -> DataFrame:
    """Count unique customers by the number of distinct payment types they have used."""
    return spending.payment_method_diversity(
        _build_payment_details(load_report_tables(spark, source))
    )


def customer_payment_summary(
    spark: SparkSession, source: str, *, n: int = 10
) -> DataFrame:
    """Summarise each unique customer's payments and flag the top `n` by total, by count and by mean."""
    return spending.customer_payment_summary(
        spending.customer_payment_stats(
            _build_payment_details(load_report_tables(spark, source))
        ),
        n,
    )


def interval_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise repeat purchases: repeat customer count, order intervals and the most frequent buyer."""
    return intervals.interval_summary(
        _build_order_intervals(load_report_tables(spark, source))
    )


def repeat_customers(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Summarise intervals per repeat customer; flag the most frequent, fastest, slowest, most and least regular."""
    return intervals.repeat_customers(
        _build_order_intervals(load_report_tables(spark, source)), n=n
    )


def interval_bands(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count repeat orders with very short or very long intervals, and write those placed within 24 hours."""
    order_intervals = checkpoint(
        _build_order_intervals(load_report_tables(spark, source))
    )
    Store(spark, output).write(
        "zero_gap_orders", intervals.zero_gap_orders(order_intervals)
    )
    return intervals.interval_bands(order_intervals)


def monthly_repeat_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count total and repeat orders per month."""
    tables = load_report_tables(spark, source)
    return intervals.monthly_repeat_orders(
        with_unique_customer_id(tables.orders, tables.customers)
    ).orderBy("purchase_month")


def _build_payment_totals(tables: ShopTables) -> DataFrame:
    return spending.customer_payment_totals(
        tables.payments, tables.orders, tables.customers
    )


def _build_payment_details(tables: ShopTables) -> DataFrame:
    return spending.payment_details(tables.payments, tables.orders, tables.customers)


def _build_order_intervals(tables: ShopTables) -> DataFrame:
    return intervals.order_intervals(
        with_unique_customer_id(tables.orders, tables.customers)
    )
