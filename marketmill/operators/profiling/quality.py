"""Aggregate individual data quality checks into per-table summaries and cleaning recommendations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import ColumnOrName, as_column, alias_columns
from marketmill.functions.numbers import percent_half_even, total
from marketmill.operators.joins import union_all
from marketmill.operators.profiling.cells import NUMERIC_KINDS

PRIORITIES = ["HIGH", "MEDIUM", "LOW"]

# Action and priority for a column with missing values. The first matching condition applies.
MISSING_VALUE_ACTIONS = {
    "missing_pct > 50": ("drop_column", "HIGH"),
    "missing_pct > 20": ("impute_or_drop_rows", "HIGH"),
    "missing_pct > 5": ("impute", "MEDIUM"),
    "true": ("impute", "LOW"),
}

# More lenient rules for exploratory analysis, where moderate null rates get a manual review first.
EXPLORATORY_MISSING_VALUE_ACTIONS = {
    "missing_pct > 50": ("drop_column", "HIGH"),
    "missing_pct > 20": ("impute_or_drop_rows", "MEDIUM"),
    "missing_pct >= 5": ("review", "MEDIUM"),
    "true": ("impute", "LOW"),
}

TOLERATED_OUTLIER_PCT = 5


def quality_summary(counts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Summarise each table's shape, missing values and duplicates from `null_counts` and `duplicate_rows`."""
    table_stats = counts.groupBy("dataset").agg(
        *alias_columns(
            row_count=F.max("row_count"),
            column_count=F.count("*").cast("int"),
            numeric_columns=F.count_if(F.col("kind").isin(*NUMERIC_KINDS)).cast("int"),
            string_columns=F.count_if(F.col("kind") == "text").cast("int"),
            missing_cells=F.sum("null_count"),
            missing_pct=percent_half_even(F.sum("null_count"), F.sum("row_count")),
            columns_with_missing=F.count_if(F.col("null_count") > 0).cast("int"),
        )
    )
    return table_stats.join(duplicates.drop("row_count"), "dataset")


def quality_totals(summary: DataFrame) -> DataFrame:
    """Aggregate `quality_summary` into a single row of totals across all tables."""
    return summary.agg(
        *alias_columns(
            table_count=F.count("*"),
            row_count=total("row_count"),
            missing_cells=total("missing_cells"),
            duplicate_rows=total("duplicate_rows"),
            tables_with_missing=F.count_if(F.col("missing_cells") > 0),
            tables_with_duplicates=F.count_if(F.col("duplicate_rows") > 0),
        )
    )


def column_kinds(counts: DataFrame) -> DataFrame:
    """Count the columns of each kind per table."""
    return counts.groupBy("dataset", "kind").agg(F.count("*").alias("column_count"))


def cleaning_recommendations(
    missing: DataFrame,
    duplicates: DataFrame,
    outliers: DataFrame | None = None,
    gap_actions: Mapping[str, tuple[str, str]] = MISSING_VALUE_ACTIONS,
) -> DataFrame:
    """Recommend an action and priority for each issue from `missing_values`, `duplicate_rows` and `iqr_outliers`."""

    def build_recommendation(action: str, priority: str) -> Column:
        return F.struct(*alias_columns(action=F.lit(action), priority=F.lit(priority)))

    def format_issues(
        df: DataFrame,
        column: ColumnOrName,
        issue: str,
        count_column: str,
        pct_column: str,
        recommendation: Column,
    ) -> DataFrame:
        issues = df.select(
            "dataset",
            as_column(column),
            F.lit(issue),
            count_column,
            pct_column,
            recommendation["action"],
            recommendation["priority"],
        )
        return issues.toDF(
            "dataset", "column_name", "issue", "affected", "pct", "action", "priority"
        )

    missing_action = F.coalesce(
        *(
            F.when(F.expr(condition), build_recommendation(*action))
            for condition, action in gap_actions.items()
        )
    )
    duplicate_action = build_recommendation("remove_duplicates", "MEDIUM")
    tables_with_duplicates = duplicates.where(F.col("duplicate_rows") > 0)
    issue_dfs = [
        format_issues(
            missing,
            "column_name",
            "missing",
            "missing_count",
            "missing_pct",
            missing_action,
        ),
        format_issues(
            tables_with_duplicates,
            F.lit("Full Row"),
            "duplicates",
            "duplicate_rows",
            "duplicate_pct",
            duplicate_action,
        ),
    ]
    if outliers is not None:
        above_threshold = outliers.where(F.col("outlier_pct") > TOLERATED_OUTLIER_PCT)
        outlier_action = build_recommendation("treat_outliers", "MEDIUM")
        issue_dfs.append(
            format_issues(
                above_threshold,
                "column_name",
                "outliers",
                "outlier_count",
                "outlier_pct",
                outlier_action,
            )
        )
    return union_all(issue_dfs)
