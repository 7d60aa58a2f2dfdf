"""Exact quartiles, outliers, histograms and density curves for groups of any size.

The functions take measurements: rows with grouping columns, a non-null double `value`, and `units`, the scale
factor applied to `value`. Decimals are scaled to whole units, such as cents. Doubles represent those and their
halves, quarters and eighths exactly, so a price on an outlier fence or bin edge is compared without rounding
error. `by` must name at least one grouping column; use `column_index` to summarize whole columns.
"""

import math
import sys
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from marketmill.functions.columns import any_of, alias_columns, quoted
from marketmill.functions.numbers import clamp
from marketmill.operators.joins import is_broadcastable, lookup
from marketmill.operators.ordering import with_running_sums
from marketmill.runtime import checkpoint, literal_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}
IQR_FACTOR = 1.5

# Exact quantiles first assign values to logarithmic buckets, each spanning about 0.2% of its values' magnitude.
BUCKETS_PER_LOG_UNIT = 512

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# At this many bandwidths from its centre, a Gaussian kernel underflows to exactly zero.
KERNEL_CUTOFF = 39
NEGLIGIBLE_DENSITY = 1e-12


def get_scale_factor(data_type: DataType) -> int:
    return 10 ** data_type.scale if isinstance(data_type, DecimalType) else 1


def in_units_sql(name: str, data_type: DataType) -> str:
    """Return SQL that casts a numeric column to double, scaling decimals to whole units."""
    value = f"double({quoted(name)})"
    return (
        f"rint({value} * {get_scale_factor(data_type)}D)"
        if isinstance(data_type, DecimalType)
        else value
    )


def measurements(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into one row per value with its `column_index`, dropping nulls and NaNs."""
    types = [df.schema[name].dataType for name in columns]
    values_sql = ", ".join(map(in_units_sql, columns, types))
    units_sql = ", ".join(f"{get_scale_factor(data_type)}D" for data_type in types)
    return (
        df.selectExpr(
            *map(quoted, by),
            f"posexplode(array({values_sql})) AS (column_index, value)",
        )
        .where("value IS NOT NULL AND NOT isnan(value)")
        .selectExpr("*", f"array({units_sql})[column_index] AS units")
    )


def describe(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute value_count, mean, sample stddev, min_value, max_value and exact interpolated quantiles per group."""
    return _restore_original_scale(_describe_scaled(values, by, quantiles), by)


def box_stats(
    values: DataFrame, by: Sequence[str], iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Extend `describe` with IQR fences, the count of values strictly outside them, and the box plot whiskers."""
    return _restore_original_scale(
        _with_outliers(_describe_scaled(values, by, QUARTILES), values, by, iqr_factor),
        by,
    )


def approx_box_stats(
    values: DataFrame, by: Sequence[str], iqr_factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute IQR fences from approximate quartiles, and the exact count of values outside them.

    Takes two scans and does not shuffle the values.
    """
    values = values.select(*by, (F.col("value") / F.col("units")).alias("value"))
    quartiles = F.percentile_approx(
        "value", [QUARTILES["q1"], QUARTILES["q3"]], SKETCH_ACCURACY
    )
    summary = values.groupBy(*by).agg(
        *alias_columns(value_count=F.count("*"), q1=quartiles[0], q3=quartiles[1])
    )
    return _with_outliers(summary, values, by, iqr_factor)


def _describe_scaled(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles in two scans. Spark's `percentile` would hold each group in one task's memory.

    The first scan counts values per logarithmic bucket to locate the few buckets that contain the quantiles.
    The second filters to those buckets and uses a cumulative count to find the values on either side of each quantile.
    """
    value = F.col("value")
    count = F.col("value_count")
    magnitude = F.log1p(F.least(F.abs(value), F.lit(sys.float_info.max)))
    bucket = (F.signum(value) * magnitude * BUCKETS_PER_LOG_UNIT).cast("int")
    values = values.select(*by, "units", "value", bucket.alias("bucket"))
    bucket_key = [*by, "bucket"]
    positions = {
        name: (count - 1) * probability for name, probability in quantiles.items()
    }
    quantile_buckets = checkpoint(
        _find_quantile_buckets(values, by, positions.values())
    )
    join_buckets = partial(
        lookup,
        table=quantile_buckets,
        on=bucket_key,
        match_nulls=by,
        broadcast=is_broadcastable(quantile_buckets),
    )

    frequencies = (
        join_buckets(values, how="left_semi").groupBy(*bucket_key, value).count()
    )
    running_counts = with_running_sums(
        frequencies, {"so_far_in_bucket": "count"}, ["value"], bucket_key
    )
    max_rank = F.col("values_before") + F.col("so_far_in_bucket")

    def interpolate_quantile(position: Column) -> Column:
        lower = F.min(F.when(max_rank > position, value))
        upper = F.min(F.when(max_rank > F.ceil(position), value))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position % 1)
        )

    return (
        join_buckets(running_counts, how="inner")
        .groupBy(*quantile_buckets.drop("bucket", "values_before").columns)
        .agg(
            *(
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _find_quantile_buckets(
    values: DataFrame, by: Sequence[str], positions: Iterable[Column]
) -> DataFrame:
    """Return the buckets containing the values adjacent to the zero-based `positions`, with group-level statistics.

    The range of a double limits each group, and therefore each window partition, to about 700,000 buckets.
    """
    buckets = values.groupBy(*by, "units", "bucket").agg(
        *alias_columns(
            size=F.count("*"),
            centre=F.avg("value"),
            spread=F.var_pop("value"),
            low=F.min("value"),
            high=F.max("value"),
        )
    )
    group_window = Window.partitionBy(*by)
    size = F.col("size")
    offset = F.col("values_before")
    statistics = {
        "values_before": F.sum(size).over(group_window.orderBy("bucket")) - size,
        "value_count": F.sum(size).over(group_window),
        "mean": F.sum(size * F.col("centre")).over(group_window)
        / F.sum(size).over(group_window),
        "min_value": F.min("low").over(group_window),
        "max_value": F.max("high").over(group_window),
    }
    sum_of_squares = F.sum(
        size * (F.col("spread") + (F.col("centre") - F.col("mean")) ** 2)
    ).over(group_window)
    return (
        buckets.withColumns(statistics)
        .withColumn(
            "stddev", F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1))
        )
        .where(
            any_of(
                (offset <= F.ceil(position)) & (position < offset + size)
                for position in positions
            )
        )
        .select(*by, "units", "bucket", *statistics, "stddev")
    )


def _with_outliers(
    quartiles: DataFrame, values: DataFrame, by: Sequence[str], iqr_factor: float
) -> DataFrame:
    value = F.col("value")
    margin = (F.col("q3") - F.col("q1")) * iqr_factor
    bounds = checkpoint(
        quartiles.withColumns(
            {"lower_bound": F.col("q1") - margin, "upper_bound": F.col("q3") + margin}
        )
    )
    join_bounds = partial(
        lookup,
        table=bounds,
        on=by,
        how="inner",
        match_nulls=by,
        broadcast=is_broadcastable(bounds),
    )
    is_outlier = (value < F.col("lower_bound")) | (value > F.col("upper_bound"))
    inlier = F.when(~is_outlier, value)
    metrics = alias_columns(
        lower_whisker=F.min(inlier),
        upper_whisker=F.max(inlier),
        outlier_count=F.count_if(is_outlier),
    )
    return join_bounds(join_bounds(values).groupBy(*by).agg(*metrics))


def _restore_original_scale(statistics: DataFrame, by: Sequence[str]) -> DataFrame:
    return statistics.selectExpr(
        *(
            (
                f"{name} / units AS {name}"
                if data_type == "double" and name not in by
                else quoted(name)
            )
            for name, data_type in statistics.dtypes
            if name != "units"
        )
    )


def histogram(
    values: DataFrame, by: Sequence[str], bins: int | Column = 50
) -> DataFrame:
    """Compute an equal-width histogram from each group's minimum to its maximum, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is padded by 0.5 on each side. `bins`
    may be an expression over the grouping columns.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, F.col("units") / 2).otherwise(0)
    ranges = values.groupBy(*by, "units").agg(
        *alias_columns(low=min_value - padding, high=max_value + padding)
    )
    ranges = checkpoint(ranges.withColumn("bins", F.lit(bins)))

    low, high, bin_count, index = map(F.col, ("low", "high", "bins", "bin"))
    bin_frequencies = (
        lookup(
            values.drop("units"),
            ranges,
            by,
            "inner",
            match_nulls=by,
            broadcast=is_broadcastable(ranges),
        )
        .groupBy(*by, bin_index(F.col("value"), low, high, bin_count).alias("bin"))
        .count()
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return (low + (high - low) * edge_index / bin_count) / F.col("units")

    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), bin_count - 1)))
    return lookup(all_bins, bin_frequencies, [*by, "bin"], match_nulls=by).select(
        *by,
        "bin",
        *alias_columns(
            lower_edge=get_bin_edge(index),
            upper_edge=get_bin_edge(index + 1),
            frequency=F.zeroifnull("count"),
        ),
    )


def bin_index(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return the value's zero-based bin index among equal-width bins from `low` to `high`."""
    inner_bin = F.least(F.floor(bins * (value - low) / (high - low)), bins - 1)
    return F.when(value < high, inner_bin).when(value >= high, bins - 1).cast("int")


def density_curve(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid from min to max.

    Each distinct value contributes to the grid points within the kernel cutoff. Returns no rows if there are fewer
    than two distinct values.
    """
    values = checkpoint(
        measurements(df, [column]).select(
            (F.col("value") / F.col("units")).alias("value")
        )
    )
    count, low, high, stddev = values.agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev("value")
    ).first()
    if low == high:
        return literal_table(
            df.sparkSession, [], "point int, x double, density double, bandwidth double"
        )
    bandwidth = stddev * count**-0.2
    step = (high - low) / (num_points - 1)

    x = F.col("point") * step + low
    centre = (F.col("value") - low) / step
    radius = KERNEL_CUTOFF * bandwidth / step
    nearby_points = F.sequence(
        clamp(F.floor(centre - radius), 0, num_points - 1),
        clamp(F.ceil(centre + radius), 0, num_points - 1),
    )
    contributions = (
        values.groupBy("value")
        .count()
        .select("*", F.explode(nearby_points).alias("point"))
        .select(
            "point",
            (
                F.col("count") * F.exp(-(((x - F.col("value")) / bandwidth) ** 2) / 2)
            ).alias("mass"),
        )
    )
    grid = df.sparkSession.range(num_points, numPartitions=1).select(
        F.col("id").alias("point"), F.lit(0.0).alias("mass")
    )
    density = F.sum("mass") / (count * bandwidth * math.sqrt(math.tau))
    return (
        contributions.unionByName(grid)
        .groupBy("point")
        .agg(
            F.when(density < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density")
        )
        .select(
            F.col("point").cast("int"),
            x.alias("x"),
            "density",
            F.lit(bandwidth).alias("bandwidth"),
        )
    )
