"""Association measures between the categorical columns of each table, computed from contingency tables.

Contingency tables are sparse (only non-empty cells are materialised), so columns may have any cardinality.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.operators.distributions import bin_index, in_units_sql
from marketmill.operators.duplicates import nan_to_null
from marketmill.operators.joins import with_group_aggregates
from marketmill.operators.profiling.cells import COLUMN_ID, PAIR_ID, ColumnPairs, Tables
from marketmill.operators.profiling.numeric import numeric_cells
from marketmill.runtime import checkpoint, literal_table

SIZE_COLUMNS = ("pair_count", "levels_a", "levels_b")

# Phi-K's reference is a standard bivariate normal with equal-width bins over +/- this many standard deviations.
NORMAL_RANGE = 5.0

# Maximum error in Phi-K, for a contingency table of any size.
TOLERANCE = 1e-4

QUADRATURE_NODES = 8
BISECTIONS = 20
EDGE_BATCH_SIZE = 1 << 16


def chi_squared(pairs: ColumnPairs) -> DataFrame:
    """Compute each pair's row count, cardinalities and Pearson's `chi2` over all cells, including empty ones.

    Uses n * (sum of count^2 / (row total * column total) - 1), in which empty cells contribute nothing to the sum.
    """
    count = F.col("count")
    cells = checkpoint(pairs.values("string").groupBy(PAIR_ID, "x", "y").count())
    x_levels = cells.groupBy(PAIR_ID, "x").agg(
        *alias_columns(x_cells=F.count("*"), x_total=F.sum(count), first_y=F.min("y"))
    )
    y_levels = (
        with_group_aggregates(cells, x_levels, [PAIR_ID, "x"], size="x_cells")
        .groupBy(PAIR_ID, "y")
        .agg(
            *alias_columns(
                y_total=F.sum(count),
                weight=F.sum(count / F.col("x_total") * count),
                x_levels=F.count_if(F.col("y") == F.col("first_y")),
            )
        )
    )
    return y_levels.groupBy(PAIR_ID).agg(
        *alias_columns(
            pair_count=F.sum("y_total"),
            levels_a=F.sum("x_levels"),
            levels_b=F.count("*"),
            chi2=F.sum("y_total") * (F.sum(F.col("weight") / F.col("y_total")) - 1),
        )
    )


def cramers_v_matrix(tables: Tables) -> DataFrame:
    """Compute bias-corrected Cramer's V (Bergsma, 2013) for every column pair, treating all columns as categorical."""
    pairs = ColumnPairs(tables)
    n, num_rows, num_cols = (
        F.col(name).cast("double") for name in ("pair_count", "levels_a", "levels_b")
    )
    phi_squared = F.greatest(
        F.col("chi2") / n - F.try_divide((num_rows - 1) * (num_cols - 1), n - 1),
        F.lit(0.0),
    )
    # The corrected number of levels minus one, factored so that it is exactly 0 for one level or for n levels.
    dof = F.try_divide(
        F.least((num_rows - 1) * (n - num_rows), (num_cols - 1) * (n - num_cols)), n - 1
    )
    metrics = (
        chi_squared(pairs)
        .withColumn("cramers_v", F.sqrt(F.try_divide(phi_squared, dof)))
        .drop("chi2")
    )
    return pairs.per_pair(metrics, SIZE_COLUMNS)


def phi_k_matrix(tables: Tables, bins: int = 10) -> DataFrame:
    """Compute Phi-K (Baak et al., 2020) for every column pair, ranging from 0 (independent) to 1.

    Numeric columns are discretised into equal-width bins. Spark aggregates each pair to four statistics, from which
    the coefficient is solved on the driver. It is null if either column has a single level.
    """
    pairs = ColumnPairs(_bin_columns(tables, bins))
    results = [
        (pair_id, *sizes, phi_k(chi2, *sizes))
        for pair_id, *sizes, chi2 in chi_squared(pairs).collect()
    ]
    schema = f"{PAIR_ID} int, pair_count bigint, levels_a bigint, levels_b bigint, phi_k double"
    return pairs.per_pair(literal_table(pairs.spark, results, schema), SIZE_COLUMNS)


def _bin_columns(tables: Tables, bins: int) -> Tables:
    cells = numeric_cells(tables)
    min_max_rows = (
        cells.measurements()
        .groupBy(COLUMN_ID)
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    ranges = {column_id: (low, high) for column_id, low, high in min_max_rows}
    bin_exprs = {dataset: {} for dataset in tables}
    for column in cells.columns:
        low, high = ranges.get(column.id, (0.0, 0.0))
        value = F.expr(in_units_sql(column.name, column.data_type))
        bin_exprs[column.dataset][column.name] = bin_index(
            value, F.lit(low), F.lit(high), F.lit(bins)
        )
    return {
        dataset: nan_to_null(df).withColumns(bin_exprs[dataset])
        for dataset, df in tables.items()
    }


def phi_k(chi2: float, sample_size: int, num_rows: int, num_cols: int) -> float | None:
    """Return the correlation at which a binned bivariate normal matches `chi2`, scaled from noise floor to maximum."""
    if min(num_rows, num_cols) < 2:
        return None
    noise_floor = (num_rows - 1) * (num_cols - 1)
    max_chi2 = sample_size * (min(num_rows, num_cols) - 1)
    if chi2 <= noise_floor:
        return 0.0
    if math.isclose(chi2, max_chi2):
        return 1.0
    scaled_chi2 = (chi2 - noise_floor) / (max_chi2 - noise_floor)
    return _normal_correlation(
        num_rows,
        num_cols,
        scaled_chi2 * _chi2_at_full_correlation(*sorted((num_rows, num_cols))),
    )


def _normal_mass(start: np.ndarray, width: np.ndarray | float) -> np.ndarray:
    """Integrate the standard normal density over intervals. CDF differences would lose precision on narrow ones."""
    nodes, weights = np.polynomial.legendre.leggauss(2 * QUADRATURE_NODES)
    points = start + width * (nodes[:, None] + 1) / 2
    return weights @ np.exp(-points * points / 2) * width / 2 / math.sqrt(math.tau)


def _chi2_at_full_correlation(min_bins: int, max_bins: int) -> float:
    """Compute the binned normal's chi-squared per observation at correlation 1, where all mass is on the diagonal.

    The result would be `min_bins - 1` if every fine bin lay within one coarse bin. Each coarse bin edge that splits
    a fine bin reduces it, so only those edges need to be evaluated.
    """
    coarse_width = 2 * NORMAL_RANGE / min_bins
    fine_width = 2 * NORMAL_RANGE / max_bins
    chi2 = min_bins - 1.0
    for batch_start in range(1, min_bins, EDGE_BATCH_SIZE):
        indices = np.arange(batch_start, min(batch_start + EDGE_BATCH_SIZE, min_bins))
        edges = indices * coarse_width - NORMAL_RANGE
        offsets = indices * (max_bins % min_bins / min_bins) % 1 * fine_width
        mass_below = _normal_mass(edges - offsets, offsets)
        mass_above = _normal_mass(edges, fine_width - offsets)
        weights = 1 / _normal_mass(
            edges - coarse_width, coarse_width
        ) + 1 / _normal_mass(edges, coarse_width)
        chi2 -= np.sum(mass_below * mass_above / (mass_below + mass_above) * weights)
    return chi2


def _normal_correlation(num_rows: int, num_cols: int, target_chi2: float) -> float:
    """Solve for the correlation at which the binned normal's chi-squared per observation equals `target_chi2`.

    Chi-squared is derived from the excess of the joint CDF over the CDF under independence. By Plackett's
    identity, that excess is an integral over the angle whose sine is the correlation, so each bisection
    step only needs to integrate one additional interval.

    Bins of width h act like noise of variance h^2 / 12, which shifts the correlation by h^2 / 24 on each axis
    (Sheppard's correction). A step of sqrt(6 * TOLERANCE) thus approximates narrower bins to half the tolerance.
    """
    max_bins = math.ceil(2 * NORMAL_RANGE / math.sqrt(6 * TOLERANCE))
    x, y = (
        np.linspace(-NORMAL_RANGE, NORMAL_RANGE, min(bins, max_bins) + 1)
        for bins in (num_rows, num_cols)
    )
    expected = np.outer(*(_normal_mass(edges[:-1], np.diff(edges)) for edges in (x, y)))
    products = np.outer(x, y)
    squares = np.add.outer(x * x, y * y) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)

    def compute_chi2(excess: np.ndarray) -> float:
        return np.sum(np.diff(np.diff(excess, axis=0), axis=1) ** 2 / expected)

    def integrate(start: float, width: float) -> np.ndarray:
        angles = start + width * (nodes + 1) / 2
        integrand = [
            np.exp((products * np.sin(t) - squares) / np.cos(t) ** 2) for t in angles
        ]
        return np.tensordot(weights, integrand, axes=1) * width / 2 / math.tau

    angle, step, excess = 0.0, math.pi / 2, 0.0
    for _ in range(BISECTIONS):
        step /= 2
        if compute_chi2(next_excess := excess + integrate(angle, step)) < target_chi2:
            angle, excess = angle + step, next_excess
    return math.sin(angle + step / 2)
