"""Null counts, cardinality and frequent values for every column. NaN counts as missing; blank strings do not."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import percent_half_even
from marketmill.functions.text import contains_any_ignore_case, word_count
from marketmill.operators.ordering import descending, top_n_per_group, with_row_number
from marketmill.operators.profiling.cells import (
    COLUMN_ID,
    NUMERIC_KINDS,
    Cells,
    Tables,
    select_columns,
    union_or_empty,
)
from marketmill.runtime import literal_table

# A severity applies when the rounded percentage of missing values exceeds its threshold.
SEVERITIES = {"CRITICAL": 50, "HIGH": 20, "MEDIUM": 5}

DATE_WORDS = ("date", "time")

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def null_counts(tables: Tables) -> DataFrame:
    """Compute `row_count` and `null_count` for each column."""
    return Cells(tables).aggregate(
        row_count="count(*)", null_count="count(*) - count({0})"
    )


def missing_values(counts: DataFrame) -> DataFrame:
    """Assign a severity to each column with missing values, given `null_counts` or `column_statistics` output."""
    severity_cases = (
        F.when(F.col("missing_pct") > threshold, severity)
        for severity, threshold in SEVERITIES.items()
    )
    return (
        counts.where(F.col("null_count") > 0)
        .select(
            "dataset",
            "column_name",
            *alias_columns(
                missing_count=F.col("null_count"),
                total_rows=F.col("row_count"),
                missing_pct=percent_half_even("null_count", "row_count"),
            ),
        )
        .withColumn("severity", F.coalesce(*severity_cases, F.lit("LOW")))
    )


def approx_cardinality(
    tables: Tables, statistics: DataFrame | None = None
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column.

    Takes one scan and shuffles no raw values. Pass precomputed `column_statistics` to reuse its counts instead.
    """
    estimate = f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_BITS}))"
    agg_templates = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({0})",
        "approx_distinct": f"least({estimate}, count({{0}}))",
    }
    if statistics is None:
        counts = Cells(tables).aggregate(**agg_templates)
    else:
        counts = statistics.withColumnRenamed("distinct_count", "approx_distinct")
    return counts.select("dataset", "column_name", *agg_templates)


def statistics_aggregates(cells: Cells) -> list[Column]:
    """Build the aggregate expressions that `column_statistics` applies to `Cells.frequencies`."""
    frequency = F.col("frequency")
    is_present = cells.is_present()
    int_value = cells.value("bigint", ["integer"])
    float_value = cells.value("double", ["float"])
    text_value = cells.value("string", ["text"])
    return alias_columns(
        row_count=F.sum(frequency),
        non_null_count=F.sum(F.when(is_present, frequency)),
        distinct_count=F.count_if(is_present),
        top_frequency=F.max(frequency),
        min_integer=F.min(int_value),
        max_integer=F.max(int_value),
        has_negative=F.bool_or(cells.value("double", NUMERIC_KINDS) < 0),
        fits_float32=F.bool_and(float_value == float_value.cast("float")),
        word_total=F.sum(word_count(text_value) * frequency),
        has_separator=F.bool_or(text_value.rlike("[ _-]")),
    )


def column_statistics(
    tables: Tables, summaries: Iterable[Row] | None = None
) -> DataFrame:
    """Compute the exact per-column statistics used for profiles and schema recommendations.

    All statistics derive from one value frequency count, and Spark computes only those that the caller selects. If
    another pass has already computed `statistics_aggregates` per column, pass them as `summaries` to skip the scan.
    """
    cells = Cells(tables)
    metrics = cells.frequencies().groupBy(COLUMN_ID).agg(*statistics_aggregates(cells))
    if summaries is not None:
        precomputed_rows = (
            [row[name] for name in metrics.columns] for row in summaries
        )
        metrics = literal_table(cells.spark, precomputed_rows, metrics.schema.toDDL())
    return cells.per_column(
        metrics, ["row_count", "non_null_count", "distinct_count", "top_frequency"]
    ).withColumns(
        {
            "null_count": F.col("row_count") - F.col("non_null_count"),
            "distinct_ratio": F.zeroifnull(F.try_divide("distinct_count", "row_count")),
            "is_unique": F.col("top_frequency") <= 1,
        }
    )


def date_samples(tables: Tables, n: int = 3) -> DataFrame:
    """Return the `n` smallest non-null values of each column with a date-like name, as a comma-separated string."""
    cells = Cells(tables, lambda column: column.is_named(*DATE_WORDS))
    sample_dfs = (
        tables[column.dataset]
        .selectExpr(f"{column.sql} AS value")
        .dropna()
        .orderBy("value")
        .limit(n)
        .selectExpr(
            f"{column.id} AS {COLUMN_ID}", "listagg(string(value), ', ') AS samples"
        )
        for column in cells.columns
    )
    return union_or_empty(cells.spark, sample_dfs, f"{COLUMN_ID} int, samples string")


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's kind and exact counts, plus sample values for columns with date-like names."""
    profile = column_statistics(tables).join(
        F.broadcast(date_samples(tables)), COLUMN_ID, "left"
    )
    return profile.select(
        *(
            "dataset",
            "column_name",
            "kind",
            "non_null_count",
            "null_count",
            "distinct_count",
        ),
        contains_any_ignore_case("column_name", *DATE_WORDS).alias("is_date_like"),
        "samples",
    )


def value_counts(tables: Tables) -> DataFrame:
    """Count each column's non-null values, returned as strings and ranked by descending frequency, then by string."""
    cells = Cells(tables)
    values = (
        cells.frequencies()
        .select(COLUMN_ID, cells.value("string").alias("value"), "frequency")
        .dropna()
    )
    ranked = with_row_number(
        values, "position", [descending("frequency"), "value"], [COLUMN_ID]
    )
    position = F.col("position").cast("int")
    return cells.labelled(ranked).select(
        "dataset", "column_name", "value", "frequency", position
    )


def repetitive_columns(
    tables: Tables,
    threshold: float = 0.1,
    n: int = 5,
    *,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Return `frequent_values` for the columns whose ratio of distinct values to rows is below `threshold`.

    HyperLogLog estimates first prune columns above twice the threshold, a margin of over 100 standard errors.
    These are also the most expensive to count exactly. Pass precomputed `column_statistics` to skip that scan.
    """
    estimates = approx_cardinality(tables, statistics).where(
        F.col("approx_distinct") <= 2 * threshold * F.col("row_count")
    )
    candidates = {(row.dataset, row.column_name) for row in estimates.collect()}
    top_values = frequent_values(select_columns(tables, candidates), n)
    return top_values.where(
        F.col("distinct_count") / F.col("row_count") < threshold
    ).drop("row_count")


def frequent_values(tables: Tables, n: int = 5) -> DataFrame:
    """Return each column's counts and `n` most frequent non-null values. Ties sort ascending in the native type."""
    cells = Cells(tables)
    frequencies = cells.frequencies()
    column_counts = frequencies.groupBy(COLUMN_ID).agg(
        *alias_columns(
            row_count=F.sum("frequency"), distinct_count=F.count_if(cells.is_present())
        )
    )
    # Rank nulls last instead of filtering them out first, so that both uses of `frequencies` share one shuffle.
    order_by = [cells.is_present().desc(), F.desc("frequency"), *cells.slots]
    top_values = top_n_per_group(
        frequencies.join(F.broadcast(column_counts), COLUMN_ID),
        [COLUMN_ID],
        order_by,
        n,
    )
    return cells.labelled(top_values.where(cells.is_present())).select(
        "dataset",
        "column_name",
        "position",
        *alias_columns(
            text_value=cells.value("string", ["text", "boolean", "other"]),
            number_value=cells.value("double", NUMERIC_KINDS),
            time_value=cells.value("timestamp_ntz", ["timestamp"]),
        ),
        "frequency",
        "distinct_count",
        "row_count",
    )
