"""Exact monetary arithmetic, percentages and statistics computed from partial aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmill.functions.columns import ColumnOrName, as_column

MONEY = "decimal(20,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY)


def total(count: ColumnOrName) -> Column:
    """Return the sum of the counts, or 0 if there are none."""
    return F.zeroifnull(F.sum(count))


def money_average(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `amount / count` as the nearest double, or null if `count` is 0.

    Uses a single division on whole cents so that equal means compare equal, e.g. 300.30 / 3 and 100.10 / 1.
    """
    return F.try_divide(
        (as_column(amount) * 100).cast("double"), as_column(count) * 100
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if `denominator` is 0."""
    return F.try_divide(as_column(numerator).cast("double") * 100, denominator)


def percent_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return a percentage of a total count with HALF_EVEN rounding, as used in the quality reports."""
    return F.bround(_decimal_percent(numerator, denominator), scale).cast(
        f"decimal({3 + scale},{scale})"
    )


def percent_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage to two decimal places with HALF_UP rounding, as used in the dashboards."""
    return F.round(_decimal_percent(numerator, denominator), 2).cast("decimal(20,2)")


def _decimal_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        as_column(numerator).cast(MONEY) * 100, as_column(denominator).cast(MONEY)
    )


def most_frequent(value_col: str, frequency_col: str) -> Column:
    """Return the mode of a frequency table, ignoring nulls and breaking ties by the lowest value."""
    candidate = as_column(value_col)
    return F.min_by(
        candidate,
        F.when(candidate.isNotNull(), F.struct(-F.col(frequency_col), candidate)),
    )


def pooled_stddev(count_col: str, mean_col: str, variance_col: str) -> Column:
    """Compute the overall sample standard deviation from subgroup counts, means and population variances.

    The between-group sum of squares uses centred co-moments. The naive difference-of-squares formula suffers
    catastrophic cancellation when values are large relative to their spread, as with coordinates.
    """
    group_size = F.col(count_col)
    group_sum = group_size * F.col(mean_col)
    ss_within = F.sum(group_size * F.col(variance_col))
    ss_between = F.regr_sxy(group_sum, mean_col) - F.sum(group_sum) / F.sum(
        group_size
    ) * F.regr_sxy(group_size, mean_col)
    return F.sqrt(
        F.try_divide(
            ss_within + F.greatest(ss_between, F.lit(0.0)), F.sum(group_size) - 1
        )
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute Pearson's r for non-null pairs. Return null if either column is constant, where `corr` would raise."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary,
        clamp(
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
            -1.0,
            1.0,
        ),
    )
