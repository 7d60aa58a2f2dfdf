import random
import statistics

import pytest

from marketmill.operators.geography import build_zip_reference
from marketmill.operators.spellings import city_spelling_groups
from marketmill.plans.locations import jobs
from marketmill.sources.schemas import MissingColumnsError
from marketmill.sources.store import Store
from tests.comparison import assert_same_rows

SAMPLES_SCHEMA = (
    "zip_code_prefix int, state string, city string, lat double, lng double"
)

CANONICAL_SAMPLE = {
    "geolocation_zip_code_prefix": 1,
    "geolocation_state": "AA",
    "geolocation_city": "canon",
    "geolocation_lat": 0,
    "geolocation_lng": 0,
}


def test_quality_tiers_start_at_10_and_50_samples(table):
    rows = [
        (size, "AA", "a", 1.0, 2.0) for size in (1, 9, 10, 49, 50) for _ in range(size)
    ]
    zip_reference = build_zip_reference(
        table(
            [*rows, (9, None, "a", 1.0, 2.0), (9, "AA", "a", float("nan"), 2.0)],
            SAMPLES_SCHEMA,
        )
    )
    assert_same_rows(
        zip_reference.select("coordinate_samples", "data_quality", "latitude_stddev"),
        [
            (1, "Low", 0.0),
            (9, "Low", 0.0),
            (10, "Medium", 0.0),
            (49, "Medium", 0.0),
            (50, "High", 0.0),
        ],
    )


def test_canonical_city_ignores_nulls_and_breaks_ties_by_code_point(table):
    rows = [
        (1, "AA", city, 60.0 + offset, offset)
        for city in ("b", "a", "Z", None, None)
        for offset in (-1.0, 1.0)
    ]
    reference_row = build_zip_reference(table(rows, SAMPLES_SCHEMA)).first()
    assert (reference_row.canonical_city_name, reference_row.city_name_variations) == (
        "Z",
        3,
    )
    assert (reference_row.lat_spread_km, reference_row.lon_spread_km) == (222, 111)


def test_small_stddev_is_numerically_stable_across_city_spellings(table):
    rng = random.Random(1)
    rows = [
        (1, "AA", f"c{n % 7}", -23.5 + n % 7 * 1e-7 + rng.random() * 1e-7, 0.0)
        for n in range(500)
    ]
    expected = statistics.stdev(row[3] for row in rows)
    assert build_zip_reference(
        table(rows, SAMPLES_SCHEMA)
    ).first().latitude_stddev == pytest.approx(expected, rel=1e-6, abs=0)


def test_zip_reference_accepts_column_aliases_and_rejects_missing_columns(
    spark, table, tmp_path
):
    samples = table([(1, "AA", "a", 1.0, 2.0)], SAMPLES_SCHEMA)
    complete_store = Store(spark, tmp_path / "complete")
    partial_store = Store(spark, tmp_path / "partial")
    complete_store.write("geolocation", samples)
    partial_store.write("geolocation", samples.drop("lng"))
    assert (
        jobs.zip_code_reference(spark, complete_store.folder).first().avg_longitude == 2
    )
    with pytest.raises(MissingColumnsError, match="geolocation_lng"):
        jobs.zip_code_reference(spark, partial_store.folder)


def test_customers_join_on_zip_prefix_and_state(spark, source):
    customers = [
        dict(
            customer_id=customer_id,
            customer_zip_code_prefix=1,
            customer_state=state,
            customer_city=city,
        )
        for customer_id, state, city in (
            ("blank", "AA", None),
            ("elsewhere", "BB", "own"),
            ("right", "AA", "canon"),
        )
    ]
    result = jobs.standardize_customers(
        spark, source(shop_customers=customers, geolocation=[CANONICAL_SAMPLE])
    )
    assert_same_rows(
        result.select(
            "customer_id", "standardized_city_name", "city_name_standardized"
        ),
        [
            ("blank", "canon", True),
            ("elsewhere", "own", False),
            ("right", "canon", False),
        ],
    )


def test_seller_city_standardization_applies_first_matching_rule(spark, source):
    # Synthetic, intentionally malformed city names mapped to their standardized values.
    expected = {
        "\t12345 ": "canon",
        "a / b": "a",
        "a, b/c": "a, b",
        " a\\b": "a\\b",
        "a\xa0, b": "a",
        "typo": "canon",
    }
    sellers = [
        dict(
            seller_id=city,
            seller_zip_code_prefix=1,
            seller_state="AA",
            seller_city=city,
        )
        for city in expected
    ]
    result = jobs.standardize_sellers(
        spark, source(sellers=sellers, geolocation=[CANONICAL_SAMPLE])
    )
    assert_same_rows(
        result.where("was_standardized").select("seller_id", "standardized_city_name"),
        expected.items(),
    )


def test_groups_transitively_linked_spellings_within_each_state(table):
    names = [f"n{i:03}" for i in range(100)]
    random.Random(2).shuffle(names)
    linked_rows = [
        (prefix, "AA", city, None, None)
        for prefix in range(99)
        for city in names[prefix : prefix + 2]
    ]
    isolated_rows = [(0, "BB", names[0], None, None), (500, "AA", "alone", None, None)]
    groups = city_spelling_groups(
        table([*linked_rows, linked_rows[81], *isolated_rows], SAMPLES_SCHEMA)
    )
    assert_same_rows(
        groups.groupBy(
            "state", "group_city", "group_spellings", "group_prefixes"
        ).count(),
        [
            ("AA", linked_rows[81][2], 100, 99, 100),
            ("AA", "alone", 1, 1, 1),
            ("BB", names[0], 1, 1, 1),
        ],
    )


def test_customer_reports_count_standardized_and_geocoded_rows(spark, source, output):
    locations = [(1, "canon"), (1, "Canon"), (1, None), (2, "elsewhere")]
    customers = [
        dict(customer_zip_code_prefix=prefix, customer_city=city, customer_state="AA")
        for prefix, city in locations
    ]
    folder = source(shop_customers=customers, geolocation=[CANONICAL_SAMPLE] * 12)
    store = Store(spark, output)
    jobs.standardize_customers(spark, folder, output)
    jobs.enrich_customers(spark, folder, output)
    assert_same_rows(store.read("standardized_customers_report"), [(4, 2, 50, 3, 2)])
    assert_same_rows(
        store.read("enriched_customers_report"), [(4, 3, 75, 12.0, 0, 3, 0)]
    )
