"""Jobs that profile the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators.profiling import (
    association,
    columns,
    correlation,
    numeric,
    report,
)
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store

COUNTED_COLUMNS = {
    "shop_orders": ("order_status",),
    "order_payments": ("payment_type",),
    "order_reviews": ("review_score",),
    "shop_customers": ("customer_state",),
    "sellers": ("seller_state",),
}
CATEGORICAL_COLUMNS = {
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_city",
        "geolocation_state",
    ),
    "shop_customers": ("customer_zip_code_prefix", "customer_city", "customer_state"),
    "sellers": ("seller_zip_code_prefix", "seller_city", "seller_state"),
    "order_payments": ("payment_sequential", "payment_type", "payment_installments"),
}
CORRELATED_TABLES = ("order_items", "order_payments", "products", "geolocation")

# Numeric columns that are identifiers rather than measures.
NUMERIC_ID_COLUMNS = (
    "order_item_id",
    "payment_sequential",
    "geolocation_zip_code_prefix",
)


def value_counts(spark: SparkSession, source: str, *, top_states: int = 5) -> DataFrame:
    """Count orders by status, payments by type and reviews by score, and list the top customer and seller states."""
    counts = columns.value_counts(RawTables(spark, source).columns(COUNTED_COLUMNS))
    return counts.where(
        ~F.col("column_name").endswith("_state") | (F.col("position") <= top_states)
    )


def describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact summary statistics for the measures in items, payments, reviews, products and geolocation."""
    tables = RawTables(spark, source).only(*CORRELATED_TABLES, "order_reviews")
    return numeric.describe_numeric(
        {name: df.drop(*NUMERIC_ID_COLUMNS) for name, df in tables.items()}
    )


def pearson_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlation between every pair of numeric columns in each table."""
    return correlation.pearson_matrix(RawTables(spark, source).only(*CORRELATED_TABLES))


def spearman_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Spearman rank correlation between every pair of numeric columns in each table."""
    return correlation.spearman_matrix(
        RawTables(spark, source).only(*CORRELATED_TABLES)
    )


def cramers_v_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute Cramer's V between categorical columns, such as zip prefix, city and state."""
    return association.cramers_v_matrix(
        RawTables(spark, source).columns(CATEGORICAL_COLUMNS)
    )


def phi_k_matrix(spark: SparkSession, source: str, *, bins: int = 10) -> DataFrame:
    """Measure linear and non-linear association (phi_k) between each table's numeric and categorical columns."""
    tables = RawTables(spark, source).only("order_payments", "products", "geolocation")
    return association.phi_k_matrix(
        {name: df.drop("order_id", "product_id") for name, df in tables.items()}, bins
    )


def table_profile_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    minimal: bool = False
) -> DataFrame:
    """Profile every raw table, write the sections under profile/, and return all metrics in one DataFrame.

    Set `minimal` to skip the correlations.
    """
    sections = report.profile_sections(dict(RawTables(spark, source)), minimal=minimal)
    return report.flatten_profile(
        Store(spark, output).section("profile").write_all(sections)
    )
