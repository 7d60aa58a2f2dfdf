"""Streaming jobs. Each ingests one raw table's files as they arrive and returns its output table once up to date.

Rerunning a job with the same `output` resumes from its checkpoint. `files_per_batch` limits the micro-batch size,
and `every_seconds` keeps the job running at that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store
from marketmill.streaming import totals
from marketmill.streaming.batches import run_micro_batches


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily revenue as order items arrive."""
    raw = RawTables(spark, source)
    store = Store(spark, output).section("stream_daily_revenue")
    stream_df = raw.stream("order_items", files_per_batch)
    revenue_sink = totals.DailyRevenue(
        store, raw.orders, raw.fingerprint("shop_orders")
    )
    return run_micro_batches(revenue_sink, stream_df, store, every_seconds)


def stream_zip_reference(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the zip reference as coordinate samples arrive, without rereading earlier samples."""
    raw = RawTables(spark, source)
    store = Store(spark, output).section("stream_zip_reference")
    stream_df = raw.stream("geolocation", files_per_batch)
    return run_micro_batches(
        totals.ZipReference(store), stream_df, store, every_seconds
    )


def stream_review_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming reviews by review ID, quarantining rows with invalid scores."""
    raw = RawTables(spark, source)
    store = Store(spark, output).section("stream_review_upsert")
    stream_df = raw.stream("order_reviews", files_per_batch)
    return run_micro_batches(totals.Reviews(store), stream_df, store, every_seconds)


def stream_payment_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of orders whose payments do not match their item totals, removing each once it reconciles."""
    raw = RawTables(spark, source)
    store = Store(spark, output).section("stream_payment_reconciliation")
    stream_df = raw.stream("order_payments", files_per_batch)
    return run_micro_batches(
        totals.PaymentMismatches(store, raw.orders, raw.order_items),
        stream_df,
        store,
        every_seconds,
    )
