"""Derive canonical cities and coordinates per zip area, and use them to enrich customers and sellers.

An area is a zip prefix within a state. String comparisons are exact: case, accents and whitespace all matter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import (
    ColumnOrName,
    any_of,
    count_true,
    flag,
    alias_columns,
)
from marketmill.functions.geometry import KM_PER_DEGREE
from marketmill.functions.numbers import most_frequent, percent_half_even, pooled_stddev
from marketmill.functions.text import contains_any_ignore_case, strip, text_before
from marketmill.operators.joins import is_broadcastable, lookup
from marketmill.runtime import checkpoint
from marketmill.sources.schemas import resolve_columns

AREA_KEY = ("zip_code_prefix", "state")

SAMPLE_COLUMNS = {
    "geolocation_zip_code_prefix": "zip_code_prefix",
    "geolocation_state": "state",
    "geolocation_city": "city",
    "geolocation_lat": "latitude",
    "geolocation_lng": "longitude",
}

# Minimum number of coordinate samples for each quality tier.
QUALITY_TIERS = {"High": 50, "Medium": 10, "Low": 0}

# Area columns added to enriched customers and sellers, mapped to their output names.
AREA_ATTRIBUTES = {
    "avg_latitude": "avg_latitude",
    "avg_longitude": "avg_longitude",
    "coordinate_samples": "geo_coordinate_samples",
    "data_quality": "geo_data_quality",
    "lat_spread_km": "lat_spread_km",
    "lon_spread_km": "lon_spread_km",
}

STANDARDIZED_SELLER_COLUMNS = (
    "seller_id",
    "seller_zip_code_prefix",
    "original_city_name",
    "standardized_city_name",
    "seller_state",
    "was_standardized",
)
SELLER_DIMENSION_FLAGS = (
    "anomaly_numeric_city",
    "anomaly_contains_slashes",
    "anomaly_contains_commas",
    "anomaly_contains_brasil",
    "anomaly_too_short",
)
SELLER_FLAGS = (
    *SELLER_DIMENSION_FLAGS,
    "anomaly_extra_spaces",
    "has_canonical_mismatch",
)


def select_coordinate_samples(geolocation: DataFrame) -> DataFrame:
    """Select coordinate samples with short column names. Accepts aliases such as `lat`; raises on a missing column."""
    resolved = resolve_columns(geolocation, SAMPLE_COLUMNS)
    return resolved.select(*SAMPLE_COLUMNS).toDF(*SAMPLE_COLUMNS.values())


def select_located_samples(geolocation: DataFrame) -> DataFrame:
    """Select samples that have an area and both coordinates. Duplicates are kept, so they carry more weight."""
    return select_coordinate_samples(geolocation).dropna(
        subset=[*AREA_KEY, "latitude", "longitude"]
    )


def quality_tier(sample_count: Column) -> Column:
    return F.coalesce(
        *(
            F.when(sample_count >= min_samples, tier)
            for tier, min_samples in QUALITY_TIERS.items()
        )
    )


def build_zip_reference(geolocation: DataFrame) -> DataFrame:
    """Compute each area's most frequent city spelling, sample centroid and spread, and quality tier.

    A single scan computes partial aggregates per spelling, which are then merged per area.
    """
    axes = ("latitude", "longitude")
    aggregates = {"avg": F.avg, "min": F.min, "max": F.max, "variance": F.var_pop}
    spelling_stats = (
        select_located_samples(geolocation)
        .groupBy(*AREA_KEY, "city")
        .agg(
            F.count("*").alias("samples"),
            *(
                aggregate(axis).alias(f"{stat}_{axis}")
                for axis in axes
                for stat, aggregate in aggregates.items()
            ),
        )
    )
    sample_count = F.sum("samples")

    def weighted_mean(axis: str) -> Column:
        return F.sum(F.col(f"avg_{axis}") * F.col("samples")) / sample_count

    def extent(axis: str) -> Column:
        return F.max(f"max_{axis}") - F.min(f"min_{axis}")

    def stddev(axis: str) -> Column:
        return F.when(extent(axis) == 0, 0.0).otherwise(
            pooled_stddev("samples", f"avg_{axis}", f"variance_{axis}")
        )

    return spelling_stats.groupBy(*AREA_KEY).agg(
        *alias_columns(
            canonical_city_name=most_frequent("city", "samples"),
            avg_latitude=weighted_mean("latitude"),
            avg_longitude=weighted_mean("longitude"),
            min_latitude=F.min("min_latitude"),
            max_latitude=F.max("max_latitude"),
            min_longitude=F.min("min_longitude"),
            max_longitude=F.max("max_longitude"),
            latitude_stddev=stddev("latitude"),
            longitude_stddev=stddev("longitude"),
            coordinate_samples=sample_count,
            city_name_variations=F.count("city"),
            lat_spread_km=F.bround(extent("latitude") * KM_PER_DEGREE, 2),
            lon_spread_km=F.bround(
                extent("longitude")
                * KM_PER_DEGREE
                * F.cos(F.radians(weighted_mean("latitude"))),
                2,
            ),
            data_quality=quality_tier(sample_count),
        )
    )


def build_area_lookup(geolocation: DataFrame) -> DataFrame:
    """Build a checkpointed lookup table from `build_zip_reference`, with a broadcast hint if it is small enough.

    Without the hint, Spark estimates its size from all samples and shuffles every customer before finding it small.
    """
    areas = checkpoint(
        build_zip_reference(geolocation).select(
            *AREA_KEY, "canonical_city_name", *AREA_ATTRIBUTES
        )
    )
    return F.broadcast(areas) if is_broadcastable(areas) else areas


def zip_reference_report(areas: DataFrame) -> DataFrame:
    """Return one row with area, distinct prefix and state counts, and the count and percentage per quality tier."""
    tier_conditions = {
        tier.lower(): F.col("data_quality") == tier for tier in QUALITY_TIERS
    }
    return areas.agg(
        *alias_columns(
            total_rows=F.count("*"),
            distinct_prefixes=F.count_distinct("zip_code_prefix"),
            distinct_states=F.count_distinct("state"),
        ),
        *_count_and_percent_metrics(tier_conditions, decimals=1),
    )


def with_area(df: DataFrame, areas: DataFrame, role: str) -> DataFrame:
    """Add the canonical city and AREA_ATTRIBUTES, or nulls for an unknown area. `role` is "customer" or "seller"."""
    join_key = [f"{role}_{name}" for name in AREA_KEY]
    attributes = areas.select(*AREA_KEY, "canonical_city_name", *AREA_ATTRIBUTES)
    return lookup(
        df,
        attributes.toDF(*join_key, "canonical_city_name", *AREA_ATTRIBUTES.values()),
        join_key,
    )


def enrich_customers(customers: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the customer dimension with the original and standardized city names and AREA_ATTRIBUTES."""
    return with_area(customers, areas, "customer").select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        F.col("customer_city").alias("original_city_name"),
        F.coalesce("canonical_city_name", "customer_city").alias(
            "standardized_city_name"
        ),
        "customer_state",
        _differs_from_canonical("customer_city").alias("city_name_standardized"),
        *AREA_ATTRIBUTES.values(),
    )


def standardize_customers(customers: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each customer with their area's canonical city, falling back to the original city."""
    return enrich_customers(customers, areas).drop(*AREA_ATTRIBUTES.values())


def flag_seller_anomalies(sellers: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each seller with its canonical city, SELLER_FLAGS and the number of flags set."""
    return _with_seller_flags(sellers, areas).select(
        *sellers.columns,
        "canonical_city_name",
        count_true(SELLER_FLAGS).alias("total_anomaly_flags"),
        *SELLER_FLAGS,
    )


def standardize_sellers(sellers: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each seller with its standardized city and SELLER_FLAGS."""
    return _repair_cities(_with_seller_flags(sellers, areas)).select(
        *STANDARDIZED_SELLER_COLUMNS, *SELLER_FLAGS
    )


def enrich_sellers(sellers: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the seller dimension with the standardized city, SELLER_DIMENSION_FLAGS and AREA_ATTRIBUTES."""
    standardized = _repair_cities(_with_seller_flags(sellers, areas))
    return standardized.select(
        *STANDARDIZED_SELLER_COLUMNS, *SELLER_DIMENSION_FLAGS, *AREA_ATTRIBUTES.values()
    )


def _differs_from_canonical(city_column: str) -> Column:
    return F.isnotnull("canonical_city_name") & ~F.equal_null(
        "canonical_city_name", city_column
    )


def _with_seller_flags(sellers: DataFrame, areas: DataFrame) -> DataFrame:
    city = F.col("seller_city")
    checks = {
        "anomaly_numeric_city": strip(city).rlike(r"\A\p{Nd}+\z"),
        "anomaly_contains_slashes": city.rlike(r"[/\\]"),
        "anomaly_contains_commas": city.contains(","),
        "anomaly_contains_brasil": contains_any_ignore_case(city, "brasil"),
        "anomaly_too_short": F.length(strip(city)) < 3,
        "anomaly_extra_spaces": city.contains("  ") | city.contains(" / "),
        "has_canonical_mismatch": _differs_from_canonical("seller_city"),
    }
    return with_area(sellers, areas, "seller").withColumns(
        {name: flag(check) for name, check in checks.items()}
    )


def _repair_cities(flagged: DataFrame) -> DataFrame:
    """Strip a state or country suffix from the city if present; otherwise use the canonical city where available."""
    standardized_city = (
        F.when(F.col("anomaly_contains_slashes"), text_before("seller_city", "/"))
        .when(F.col("anomaly_contains_commas"), text_before("seller_city", ","))
        .otherwise(F.coalesce("canonical_city_name", "seller_city"))
    )
    repair_flags = (
        "anomaly_numeric_city",
        "anomaly_contains_slashes",
        "anomaly_contains_commas",
        "has_canonical_mismatch",
    )
    return flagged.withColumns(
        {
            "original_city_name": F.col("seller_city"),
            "standardized_city_name": standardized_city,
            "was_standardized": any_of(map(F.col, repair_flags)),
        }
    )


def seller_anomaly_report(flagged: DataFrame) -> DataFrame:
    """Return one row with the flagged seller count, mean flags per seller, and the count and percentage per flag."""
    mean_flags = F.bround(F.avg("total_anomaly_flags"), 2)
    conditions = {"flagged": F.col("total_anomaly_flags") > 0} | {
        name: name for name in SELLER_FLAGS
    }
    return flagged.agg(
        *alias_columns(total_rows=F.count("*"), avg_flags=mean_flags),
        *_count_and_percent_metrics(conditions),
    )


def build_standardization_report(
    standardized: DataFrame, changed_flag: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Return one row counting rows with `changed_flag` set, distinct cities before and after, and any extra `flags`."""
    return standardized.agg(
        *_standardization_metrics(changed_flag),
        *_count_and_percent_metrics({name: name for name in flags}),
    )


def coverage_report(enriched: DataFrame) -> DataFrame:
    """Return one row with coordinate coverage, the mean sample count and the row count per quality tier."""
    return enriched.agg(F.count("*").alias("total_rows"), *_coverage_metrics())


def build_location_quality_report(
    enriched: DataFrame, entity: str, changed_flag: str
) -> DataFrame:
    """Return the standardization and coverage metrics in one row labelled `entity`."""
    return enriched.agg(
        F.lit(entity).alias("entity"),
        *_standardization_metrics(changed_flag),
        *_coverage_metrics(),
    )


def _standardization_metrics(changed_flag: str) -> list[Column]:
    return [
        F.count("*").alias("total_rows"),
        *_count_and_percent_metrics({"standardized": changed_flag}),
        F.count_distinct("original_city_name").alias("cities_before"),
        F.count_distinct("standardized_city_name").alias("cities_after"),
    ]


def _coverage_metrics() -> list[Column]:
    return [
        *_count_and_percent_metrics({"located": F.isnotnull("avg_latitude")}),
        F.avg("geo_coordinate_samples").alias("avg_samples"),
        *(
            F.count_if(F.col("geo_data_quality") == tier).alias(f"{tier.lower()}_rows")
            for tier in QUALITY_TIERS
        ),
    ]


def _count_and_percent_metrics(
    conditions: dict[str, ColumnOrName], decimals: int = 2
) -> list[Column]:
    metrics = []
    for name, condition in conditions.items():
        count = F.count_if(condition)
        metrics += [
            count.alias(f"{name}_rows"),
            percent_half_even(count, F.count("*"), decimals).alias(f"{name}_pct"),
        ]
    return metrics
