import math
import random
from decimal import Decimal

import numpy as np
import pytest

from marketmill.operators.distributions import (
    approx_box_stats,
    box_stats,
    density_curve,
    describe,
    histogram,
    measurements,
)
from tests.comparison import assert_same_rows

STATISTICS = (
    "value_count",
    "mean",
    "stddev",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
)


@pytest.fixture
def samples():
    rng = random.Random(3)
    return {
        "single": [7.0],
        "pair": [-1e-300, 1e12],
        "wide": [rng.choice((-1, 1)) * rng.lognormvariate(0, 6) for _ in range(3001)],
        "one bucket": [-23.5 + rng.random() * 1e-3 for _ in range(2500)],
        "mostly one value": [
            rng.choice((5.0, 5.0, 5.0, rng.random() * 10)) for _ in range(1002)
        ],
        None: [0.0, -0.0, 1.0, 2.0, 3.0, 10.0],
    }


@pytest.fixture
def values(table, samples):
    rows = [(name, x) for name, xs in samples.items() for x in (*xs, None, math.nan)]
    return measurements(
        table([*rows, ("no values", None)], "name string, x double"), ["x"], ["name"]
    )


def test_describe_matches_numpy(values, samples):
    probabilities = np.linspace(0, 1, 5)
    expected = [
        (
            name,
            len(xs),
            np.mean(xs),
            np.std(xs, ddof=1) if len(xs) > 1 else None,
            *np.quantile(xs, probabilities),
        )
        for name, xs in samples.items()
    ]
    assert_same_rows(describe(values, ["name"]).select("name", *STATISTICS), expected)


def test_box_stats_for_entire_column(table):
    result = box_stats(
        measurements(table([(1,), (2,), (3,), (10,)], "x int"), ["x"]), ["column_index"]
    )
    stat_columns = (
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "lower_whisker",
        "upper_whisker",
        "outlier_count",
    )
    assert_same_rows(
        result.select(*stat_columns), [(1.75, 4.75, -2.75, 9.25, 1.0, 3.0, 1)]
    )


@pytest.mark.parametrize(("greatest", "outliers"), [("0.45", 0), ("0.46", 1)])
def test_price_on_iqr_bound_is_not_an_outlier(table, greatest, outliers):
    # In binary floating point, 0.3 + 1.5 * (0.3 - 0.2) is slightly less than 0.45.
    prices = table(
        [(Decimal(text),) for text in ("0.10", "0.20", "0.25", "0.30", greatest)],
        "price decimal(10,2)",
    )
    assert (
        box_stats(measurements(prices, ["price"]), ["column_index"])
        .first()
        .outlier_count
        == outliers
    )


def test_outlier_counts_are_exact_for_approximate_bounds(values, samples):
    for row in approx_box_stats(values, ["name"]).collect():
        xs = sorted(samples[row.name])
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            min_rank = math.floor((quantile - 0.001) * len(xs))
            max_rank = math.ceil((quantile + 0.001) * len(xs))
            assert (
                xs[max(min_rank - 1, 0)] <= estimate <= xs[min(max_rank, len(xs) - 1)]
            )
        assert row.value_count == len(xs)
        assert row.outlier_count == sum(
            x < row.lower_bound or x > row.upper_bound for x in xs
        )


def test_histogram_matches_numpy(values, samples):
    expected = []
    for name, xs in samples.items():
        frequencies, edges = np.histogram(xs, bins=7)
        expected += [
            (name, index, edges[index], edges[index + 1], int(n))
            for index, n in enumerate(frequencies)
        ]
    assert_same_rows(histogram(values, ["name"], 7), expected)


def test_histogram_bins_are_left_inclusive(table):
    prices = table(
        [(Decimal(cents) / 100,) for cents in range(10, 81, 10)], "price decimal(10,2)"
    )
    frequencies = histogram(
        measurements(prices, ["price"]), ["column_index"], 7
    ).select("bin", "frequency")
    assert_same_rows(frequencies, enumerate([1, 1, 1, 1, 1, 1, 2]))


def test_histogram_and_describe_include_extreme_values(table):
    xs = [-math.inf, 0.0, 5e-324, 5e307, 1e308, math.inf, math.inf]
    df = table(
        [(x, x if math.isfinite(x) else None) for x in xs], "x double, finite double"
    )
    values = measurements(df, df.columns)
    group_columns = ["column_index"]
    assert_same_rows(
        histogram(values, group_columns).groupBy(*group_columns).sum("frequency"),
        [(0, 7), (1, 4)],
    )
    assert_same_rows(
        describe(values, group_columns).select(*group_columns, "median"),
        [(0, 5e307), (1, 2.5e307)],
    )


def test_density_curve_matches_brute_force_kde(table):
    xs = np.append(np.random.default_rng(1).normal(100, 5, 4000).round(), 9000)
    bandwidth = xs.std(ddof=1) * len(xs) ** -0.2
    grid = np.linspace(xs.min(), xs.max(), 50)
    densities = [
        np.exp(-(((x - xs) / bandwidth) ** 2) / 2).mean()
        / bandwidth
        / math.sqrt(math.tau)
        for x in grid
    ]
    expected = [
        (i, grid[i], density * (density >= 1e-12), bandwidth)
        for i, density in enumerate(densities)
    ]
    assert_same_rows(
        density_curve(table([(x,) for x in xs], "x double"), "x", 50), expected
    )


def test_density_curve_requires_two_distinct_values(table):
    assert density_curve(table([(4.0,), (4.0,), (None,)], "x double"), "x").isEmpty()
