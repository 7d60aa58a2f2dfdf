"""Jobs that run data quality checks on the raw tables before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketmill.operators import duplicates
from marketmill.operators.orders import APPROVED_AT, DELIVERED_AT, SHIPPED_AT
from marketmill.operators.profiling import (
    columns,
    numeric,
    order_dates,
    quality,
    redundancy,
)
from marketmill.operators.profiling.cells import Tables
from marketmill.runtime import checkpoint, run_concurrently
from marketmill.sources.raw import RawTables
from marketmill.sources.schemas import RAW_SCHEMAS
from marketmill.sources.store import Store

TABLES_WITH_NUMERIC_COLUMNS = [
    name
    for name, schema in RAW_SCHEMAS.items()
    if any(isinstance(field.dataType, NumericType) for field in schema)
]

OUTLIER_COLUMNS = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
    "geolocation": ("geolocation_lat", "geolocation_lng"),
}


def data_quality_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run every quality check, write the report under data_quality/, and return the per-table summary."""
    return write_quality_report(dict(RawTables(spark, source)), Store(spark, output))


def write_quality_report(tables: Tables, store: Store) -> DataFrame:
    """Run the table scans concurrently, then derive the remaining sections from their small, materialised results."""
    report_store = store.section("data_quality")
    scan_results = report_store.write_all(
        {
            "column_profile": lambda: columns.column_profile(tables),
            "duplicate_rows": lambda: redundancy.duplicate_rows(tables),
            "duplicate_columns": lambda: redundancy.duplicate_columns(tables),
            "order_date_consistency": lambda: order_dates.date_consistency(
                tables["shop_orders"]
            ),
            "iqr_outliers": lambda: numeric.iqr_outliers(tables),
        }
    )
    counts = scan_results["column_profile"].selectExpr(
        "*", "non_null_count + null_count AS row_count"
    )
    missing = columns.missing_values(counts)
    summary = quality.quality_summary(counts, scan_results["duplicate_rows"])
    derived_sections = {
        "missing_values": missing,
        "column_kinds": quality.column_kinds(counts),
        "cleaning_recommendations": quality.cleaning_recommendations(
            missing, scan_results["duplicate_rows"], scan_results["iqr_outliers"]
        ),
        "summary": summary,
        "totals": quality.quality_totals(summary),
    }
    return report_store.write_all(derived_sections)["summary"]


def missing_values(spark: SparkSession, source: str) -> DataFrame:
    """List every column with missing values and assign a severity level."""
    return columns.missing_values(
        columns.null_counts(RawTables(spark, source))
    ).orderBy(F.desc("missing_pct"))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report each column's type, null count and exact distinct count, with samples for columns with date-like names."""
    return columns.column_profile(RawTables(spark, source))


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's cardinality, for tables too large for exact distinct counts."""
    return columns.approx_cardinality(RawTables(spark, source))


def duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count the exact duplicate rows in each table."""
    return redundancy.duplicate_rows(RawTables(spark, source))


def duplicate_samples(
    spark: SparkSession, source: str, *, table: str = "geolocation", n: int = 6
) -> DataFrame:
    """Return a table's most frequently duplicated rows, to help trace the source of the duplicates."""
    return duplicates.get_top_duplicates(RawTables(spark, source)[table], n)


def duplicate_columns(spark: SparkSession, source: str) -> DataFrame:
    """Compare every pair of same-typed columns within each table, to find redundant ones."""
    return redundancy.duplicate_columns(RawTables(spark, source))


def order_date_consistency(
    spark: SparkSession, source: str, *, long_days: int = 30
) -> DataFrame:
    """Count the orders whose timestamps are missing, out of sequence, late or too far apart."""
    return order_dates.date_consistency(RawTables(spark, source).orders, long_days)


def missing_dates_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Count null order timestamps by status, to distinguish stages not yet reached from data loss."""
    timestamp_cols = (APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    return order_dates.missing_by_group(
        RawTables(spark, source).orders, timestamp_cols, "order_status", "status_orders"
    )


def iqr_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Count the outliers in every numeric column using the IQR rule with exact quartiles."""
    return numeric.iqr_outliers(
        RawTables(spark, source).only(*TABLES_WITH_NUMERIC_COLUMNS)
    ).orderBy(F.desc("outlier_count"))


def approx_outlier_fences(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate IQR bounds for prices, payments and coordinates, and count the outliers."""
    return numeric.approx_outlier_fences(
        RawTables(spark, source).columns(OUTLIER_COLUMNS)
    )


def cleaning_recommendations(
    spark: SparkSession, source: str, *, exploratory: bool = False
) -> DataFrame:
    """Prioritise fixes for nulls, duplicates and outliers. Exploratory mode is more lenient and skips outliers."""
    tables = dict(RawTables(spark, source))
    scans = {
        "missing": lambda: checkpoint(
            columns.missing_values(columns.null_counts(tables))
        ),
        "duplicates": lambda: checkpoint(redundancy.duplicate_rows(tables)),
    }
    if not exploratory:
        scans["outliers"] = lambda: checkpoint(numeric.iqr_outliers(tables))
    missing_value_actions = (
        quality.EXPLORATORY_MISSING_VALUE_ACTIONS
        if exploratory
        else quality.MISSING_VALUE_ACTIONS
    )
    recommendations = quality.cleaning_recommendations(
        **run_concurrently(spark, scans), gap_actions=missing_value_actions
    )
    return recommendations.orderBy(
        F.array_position(F.lit(quality.PRIORITIES), F.col("priority")), F.desc("pct")
    )
