"""Summary statistics, outliers and histograms of every numeric column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import percent_half_even
from marketmill.operators.distributions import (
    IQR_FACTOR,
    approx_box_stats,
    box_stats,
    describe,
    histogram,
)
from marketmill.operators.profiling.cells import COLUMN_ID, Cells, Tables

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


def numeric_cells(tables: Tables) -> Cells:
    return Cells(tables, lambda column: column.is_numeric)


def describe_numeric(tables: Tables) -> DataFrame:
    """Compute exact STATISTICS for each numeric column. Columns with no values get nulls and a count of 0."""
    cells = numeric_cells(tables)
    stats = cells.per_column(
        describe(cells.measurements(), [COLUMN_ID]), ["value_count"]
    )
    return stats.select("dataset", "column_name", *STATISTICS)


def iqr_outliers(tables: Tables, factor: float = IQR_FACTOR) -> DataFrame:
    """Report numeric columns with values more than `factor` interquartile ranges outside their exact quartiles."""
    cells = numeric_cells(tables)
    outlier_stats = box_stats(cells.measurements(), [COLUMN_ID], factor).where(
        F.col("outlier_count") > 0
    )
    return cells.labelled(outlier_stats).select(
        *("dataset", "column_name", "outlier_count"),
        percent_half_even("outlier_count", "value_count").alias("outlier_pct"),
        *("lower_bound", "upper_bound", "min_value", "max_value"),
    )


def approx_outlier_fences(tables: Tables, factor: float = IQR_FACTOR) -> DataFrame:
    """Compute each numeric column's IQR fences from approximate quartiles, with an exact count of values outside them."""
    cells = numeric_cells(tables)
    outlier_stats = approx_box_stats(cells.measurements(), [COLUMN_ID], factor)
    return cells.per_column(outlier_stats, ["value_count", "outlier_count"]).select(
        "dataset",
        "column_name",
        "value_count",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "outlier_count",
    )


def histograms(tables: Tables, bins: int = 50) -> DataFrame:
    cells = numeric_cells(tables)
    binned = cells.labelled(histogram(cells.measurements(), [COLUMN_ID], bins))
    return binned.select(
        "dataset", "column_name", "bin", "lower_edge", "upper_edge", "frequency"
    )
