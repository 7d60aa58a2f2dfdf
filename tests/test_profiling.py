import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from marketmill.operators.profiling import (
    association,
    columns,
    correlation,
    quality,
    redundancy,
    report,
)
from marketmill.plans.exploration.jobs import phi_k_matrix, table_profile_report
from marketmill.plans.quality import jobs
from tests.comparison import assert_same_rows, run_sql_definition


@pytest.fixture
def gaps(table):
    """Return a 100-row table, keyed by table name, in which each column is named after its null count."""
    null_counts = (0, 4, 5, 6, 20, 21, 50, 51)
    rows = [
        tuple(None if i < null_count else i for null_count in null_counts)
        for i in range(100)
    ]
    return {
        "t": table(rows, ", ".join(f"`{null_count}` int" for null_count in null_counts))
    }


def test_severity_increases_just_above_each_threshold(gaps):
    severities = columns.missing_values(columns.null_counts(gaps)).select(
        "missing_count", "severity"
    )
    expected = {
        4: "LOW",
        5: "LOW",
        6: "MEDIUM",
        20: "MEDIUM",
        21: "HIGH",
        50: "HIGH",
        51: "CRITICAL",
    }
    assert_same_rows(severities, expected.items())


@pytest.mark.parametrize(
    ("scale", "actions", "priorities"),
    [
        (
            quality.MISSING_VALUE_ACTIONS,
            ["impute"] * 4,
            "LOW LOW MEDIUM MEDIUM HIGH HIGH HIGH",
        ),
        (
            quality.EXPLORATORY_MISSING_VALUE_ACTIONS,
            ["impute"] + ["review"] * 3,
            "LOW MEDIUM MEDIUM MEDIUM MEDIUM MEDIUM HIGH",
        ),
    ],
)
def test_cleaning_recommendations_for_missing_values(gaps, scale, actions, priorities):
    missing = columns.missing_values(columns.null_counts(gaps))
    recommendations = quality.cleaning_recommendations(
        missing, redundancy.duplicate_rows(gaps), gap_actions=scale
    )
    rows = recommendations.orderBy("affected").collect()
    assert [row.action for row in rows] == [
        *actions,
        "impute_or_drop_rows",
        "impute_or_drop_rows",
        "drop_column",
    ]
    assert [row.priority for row in rows] == priorities.split()


def test_percentages_round_half_to_even(table):
    rows = [(None if i < 1 else 0, None if i < 3 else 0) for i in range(800)]
    missing = columns.missing_values(
        columns.null_counts({"t": table(rows, "a int, b int")})
    )
    assert_same_rows(
        missing.select("missing_pct"), [(Decimal("0.12"),), (Decimal("0.38"),)]
    )


def test_duplicate_columns_require_matching_types(table):
    df = table(
        [(1, 1, 1.0, 1.0), (None, None, math.nan, None)],
        "a int, b int, c double, d double",
    )
    assert_same_rows(
        redundancy.duplicate_columns({"t": df}),
        [("t", "a", "b", 0, True), ("t", "c", "d", 0, True)],
    )


def test_long_transit_threshold_is_31_full_days(spark, source):
    orders = [
        dict(
            order_status="delivered",
            order_purchase_timestamp="2023-01-01",
            order_delivered_customer_date=arrival,
        )
        for arrival in ("2023-01-31 23:00", "2023-02-01")
    ]
    metrics = jobs.order_date_consistency(spark, source(shop_orders=orders)).first()
    assert (
        metrics.long_transit_times,
        metrics.longest_transit_time,
        metrics.long_transit_pct,
    ) == (1, 31, 50)


def test_approx_outlier_fences_count_out_of_bounds_values(spark, sample_source):
    raw_numbers = pd.DataFrame(run_sql_definition("raw_numbers", sample_source))
    fences = jobs.approx_outlier_fences(spark, sample_source).collect()
    assert len(fences) == 5
    for row in fences:
        values = raw_numbers.value[raw_numbers.column_name == row.column_name]
        assert values.quantile(0.248) <= row.q1 <= values.quantile(0.252)
        assert (
            row.outlier_count
            == (~values.between(row.lower_bound, row.upper_bound)).sum()
        )


@pytest.mark.parametrize(
    ("method", "matrix"),
    [
        ("pearson", correlation.pearson_matrix),
        ("spearman", correlation.spearman_matrix),
    ],
)
def test_correlations_match_pandas(table, method, matrix):
    rng = np.random.default_rng(2)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": base,
            "b": np.exp(base + rng.normal(size=300)).round(),
            "c": 1e6 - base,
            "flat": 0.1,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    expected = pdf.corr(method)
    rows = matrix(
        {
            "t": table(
                pdf.itertuples(index=False), "a double, b double, c double, flat double"
            )
        }
    ).collect()
    assert len(rows) == 6
    for _, col_a, col_b, count, coefficient in rows:
        assert count == len(pdf[[col_a, col_b]].dropna())
        assert (
            coefficient is None
            if col_b == "flat"
            else coefficient == pytest.approx(expected[col_a][col_b])
        )


def test_phi_k_recovers_bivariate_normal_correlation_and_detects_nonlinear_dependence(
    table,
):
    rng = np.random.default_rng(4)
    x, noise = rng.normal(size=(2, 20_000))
    rows = zip(
        x,
        0.6 * x + 0.8 * noise,
        noise,
        np.where(abs(x) > 1, "tail", "centre"),
        ["same"] * len(x),
        strict=True,
    )
    schema = "x double, linked double, free double, curve string, flat string"
    matrix = association.phi_k_matrix({"t": table(rows, schema)})
    coefficients = dict(
        matrix.where("column_a = 'x'").select("column_b", "phi_k").collect()
    )
    assert coefficients["linked"] == pytest.approx(0.6, abs=0.05)
    assert coefficients["free"] < 0.06
    assert coefficients["curve"] > 0.9
    assert coefficients["flat"] is None


def test_phi_k_increases_from_0_to_1_with_chi_squared():
    coefficients = [
        association.phi_k(chi2, 1000, 3, 400)
        for chi2 in (0, 798, 900, 1500, 1999, 2000)
    ]
    assert coefficients[:2] == [0, 0] and coefficients[-1] == 1
    assert coefficients[1:] == sorted(set(coefficients))


def binned_normal_chi2(n_rows, n_cols, rho):
    """Return chi-squared per observation for a binned bivariate normal, integrated numerically over the full grid."""
    cdf = np.vectorize(NormalDist().cdf)
    x_edges = np.linspace(-5, 5, n_rows + 1)
    y_edges = np.linspace(-5, 5, n_cols + 1)
    if rho == 1:
        joint_probs = np.diff(
            np.diff(np.minimum.outer(cdf(x_edges), cdf(y_edges)), axis=0), axis=1
        )
    else:
        x_grid = np.linspace(-5, 5, 4000 + 1)
        knots = np.linspace(-8, 8, 40_001)
        midpoints = (x_grid[1:] + x_grid[:-1])[:, None] / 2
        cond_cdf = np.interp(
            (y_edges - rho * midpoints) / math.sqrt(1 - rho**2), knots, cdf(knots)
        )
        joint_probs = (
            (np.diff(cdf(x_grid))[:, None] * np.diff(cond_cdf, axis=1))
            .reshape(n_rows, -1, n_cols)
            .sum(axis=1)
        )
    expected_probs = np.outer(np.diff(cdf(x_edges)), np.diff(cdf(y_edges)))
    return np.sum((joint_probs - expected_probs) ** 2 / expected_probs)


# Chi-squared for a 2 x 3 table saturates as rho approaches 1, so the correlation cannot be recovered there.
@pytest.mark.parametrize(
    ("shape", "rho"),
    [
        *product([(1000, 1000), (800, 1784), (10, 3001)], [0.2, 0.709, 0.999]),
        ((2, 3), 0.2),
        ((2, 3), 0.709),
    ],
)
def test_phi_k_is_within_tolerance_for_large_and_small_tables(shape, rho):
    (n_rows, n_cols), sample_size = shape, 10**9
    dof = (n_rows - 1) * (n_cols - 1)
    max_chi2 = sample_size * (n_rows - 1)
    chi2 = dof + (max_chi2 - dof) * binned_normal_chi2(
        n_rows, n_cols, rho
    ) / binned_normal_chi2(n_rows, n_cols, 1)
    assert association.phi_k(chi2, sample_size, n_rows, n_cols) == pytest.approx(
        rho, abs=association.TOLERANCE
    )


def test_phi_k_job_matches_pandas_contingency_table(spark, sample_source):
    geolocation = pd.read_parquet(f"{sample_source}/geolocation.parquet")
    observed = pd.crosstab(
        geolocation["geolocation_city"], geolocation["geolocation_state"]
    ).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    coefficient = association.phi_k(
        np.sum((observed - expected) ** 2 / expected), observed.sum(), *observed.shape
    )
    matrix = {
        (row.column_a, row.column_b): row[3:]
        for row in phi_k_matrix(spark, sample_source).collect()
    }
    reference_stats = observed.sum(), *observed.shape, coefficient
    assert matrix["geolocation_city", "geolocation_state"] == pytest.approx(
        reference_stats
    )
    assert len(matrix) == 6 + 28 + 10 and all(
        0 <= value <= 1 for *_, value in matrix.values()
    )


def test_profile_correlates_same_columns_regardless_of_row_count(spark):
    def get_column_pairs(row_count):
        exprs = (
            "string(id % 3) AS seller_id",
            "id AS seller_zip_code_prefix",
            "string(id % 150) AS seller_city",
        )
        sections = report.profile_sections(
            {"sellers": spark.range(row_count).selectExpr(*exprs)}
        )
        return sections["cramers_v"]().select("column_a", "column_b").collect()

    assert (
        get_column_pairs(20)
        == get_column_pairs(2000)
        == [("seller_zip_code_prefix", "seller_city")]
    )


def test_profile_handles_special_names_and_mixed_types(table):
    noon = datetime(2024, 1, 1, 12)
    rows = [
        (
            2**53 + n % 2,
            f"v{n % 3}",
            n % 2 == 0,
            date(2024, 1, 1 + n),
            Decimal(n) / 1000,
            n,
            n / 2,
            noon,
        )
        for n in range(12)
    ]
    schema = (
        "`a.b` bigint, `it's {0}` string, `tick``ed` boolean, date date,"
        " value decimal(12,3), copies tinyint, count float, row timestamp_ntz"
    )
    sections = {
        name: build()
        for name, build in report.profile_sections(
            {"odd one's": table(rows, schema)}
        ).items()
    }
    expected = {
        "a.b": 2,
        "it's {0}": 3,
        "tick`ed": 2,
        "date": 12,
        "value": 12,
        "copies": 12,
        "count": 12,
        "row": 1,
    }
    assert_same_rows(
        sections["columns"].select("column_name", "distinct_count"), expected.items()
    )
    median = report.flatten_profile(sections).where(
        "column_names = 'value' AND statistic = 'median'"
    )
    assert_same_rows(median.select("number_value"), [(0.0055,)])
