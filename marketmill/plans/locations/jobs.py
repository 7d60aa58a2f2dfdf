"""Jobs that derive a canonical city and coordinates per zip area and apply them to customers and sellers."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators import geography, spellings
from marketmill.sources.raw import RawTables
from marketmill.sources.store import Store


def zip_code_reference(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write the canonical city, centre, coordinate spread and data quality per zip prefix and state."""
    return write_zip_reference(
        RawTables(spark, source).geolocation, Store(spark, output)
    )


def write_zip_reference(geolocation: DataFrame, store: Store) -> DataFrame:
    zip_reference = geography.build_zip_reference(geolocation)
    return store.write_with_report(
        "zip_code_reference", zip_reference, geography.zip_reference_report
    )


def zip_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the prefixes, states and areas per quality tier in the zip code reference table."""
    return geography.zip_reference_report(
        geography.build_zip_reference(RawTables(spark, source).geolocation)
    )


def standardize_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add each customer's canonical city by zip area, keeping the original, and write the result with a report."""
    raw = RawTables(spark, source)
    return Store(spark, output).write_with_report(
        "standardized_customers",
        geography.standardize_customers(
            raw.customers, geography.build_area_lookup(raw.geolocation)
        ),
        lambda customers: geography.build_standardization_report(
            customers, "city_name_standardized"
        ),
    )


def enrich_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write the customer dimension, with a coordinate coverage report."""
    raw = RawTables(spark, source)
    return write_enriched_customers(
        raw.customers,
        geography.build_area_lookup(raw.geolocation),
        Store(spark, output),
    )


def write_enriched_customers(
    customers: DataFrame, area_lookup: DataFrame, store: Store
) -> DataFrame:
    enriched = geography.enrich_customers(customers, area_lookup)
    return store.write_with_report(
        "enriched_customers", enriched, geography.coverage_report
    )


def seller_location_anomalies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag sellers with a malformed or non-canonical city and write the result with a report."""
    raw = RawTables(spark, source)
    flagged = geography.flag_seller_anomalies(
        raw.sellers, geography.build_area_lookup(raw.geolocation)
    )
    return Store(spark, output).write_with_report(
        "flagged_sellers", flagged, geography.seller_anomaly_report
    )


def seller_anomaly_report(spark: SparkSession, source: str) -> DataFrame:
    """Count sellers by type of city anomaly."""
    raw = RawTables(spark, source)
    flagged = geography.flag_seller_anomalies(
        raw.sellers, geography.build_area_lookup(raw.geolocation)
    )
    return geography.seller_anomaly_report(flagged)


def standardize_sellers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardise seller cities by rule or canonical city lookup, and write them with anomaly flags and a report."""
    raw = RawTables(spark, source)
    standardized = Store(spark, output).write_with_report(
        "standardized_sellers",
        geography.standardize_sellers(
            raw.sellers, geography.build_area_lookup(raw.geolocation)
        ),
        lambda sellers: geography.build_standardization_report(
            sellers, "was_standardized", geography.SELLER_FLAGS
        ),
    )
    return standardized.drop(*geography.SELLER_FLAGS)


def enrich_sellers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write the seller dimension, with a coordinate coverage report."""
    raw = RawTables(spark, source)
    return write_enriched_sellers(
        raw.sellers, geography.build_area_lookup(raw.geolocation), Store(spark, output)
    )


def write_enriched_sellers(
    sellers: DataFrame, area_lookup: DataFrame, store: Store
) -> DataFrame:
    enriched = geography.enrich_sellers(sellers, area_lookup)
    return store.write_with_report(
        "enriched_sellers", enriched, geography.coverage_report
    )


def location_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report city standardisation counts and coordinate coverage for customers and sellers."""
    raw = RawTables(spark, source)
    area_lookup = geography.build_area_lookup(raw.geolocation)
    customers = geography.enrich_customers(raw.customers, area_lookup)
    sellers = geography.enrich_sellers(raw.sellers, area_lookup)
    return geography.build_location_quality_report(
        customers, "customers", "city_name_standardized"
    ).unionByName(
        geography.build_location_quality_report(sellers, "sellers", "was_standardized")
    )


def city_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group spelling variants linked by shared zip prefixes, as candidates for a single canonical city name."""
    return spellings.city_spelling_groups(RawTables(spark, source).geolocation)
