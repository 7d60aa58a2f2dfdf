"""Clean the raw tables and build a summary and audit log of the changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.operators.duplicates import drop_exact_duplicates
from marketmill.operators.joins import union_all
from marketmill.operators.products import (
    BLOCKED_PRODUCTS,
    Imputation,
    find_medians,
    impute,
    tidy_products,
)
from marketmill.operators.profiling.cells import Tables
from marketmill.operators.profiling.columns import null_counts
from marketmill.operators.profiling.redundancy import duplicate_rows
from marketmill.operators.reviews import fill_comments


class DataCleaner:
    """Fills missing review comments, cleans and imputes products, then drops exact duplicates from every table.

    Null order timestamps and photo counts are preserved because they mean the event has not occurred.
    """

    def __init__(
        self, raw_tables: Tables, blocked_product_ids: Sequence[str] = BLOCKED_PRODUCTS
    ):
        self._raw = raw_tables
        self._blocked = list(blocked_product_ids)
        self._products = tidy_products(raw_tables["products"], blocked_product_ids)
        self._medians = find_medians(self._products)
        self._filled = {
            **raw_tables,
            "products": impute(self._products, self._medians),
            "order_reviews": fill_comments(raw_tables["order_reviews"]),
        }

    def tables(self) -> dict[str, DataFrame]:
        return {name: drop_exact_duplicates(df) for name, df in self._filled.items()}

    def summary(self, cleaned_tables: Tables) -> DataFrame:
        """Return row and null counts per table, before and after cleaning.

        `cleaned_tables` should be read back from storage.
        """

        def count_rows_and_nulls(
            tables: Tables, rows_alias: str, nulls_alias: str
        ) -> DataFrame:
            by_table = null_counts(tables).groupBy("dataset")
            return by_table.agg(
                F.max("row_count").alias(rows_alias),
                F.sum("null_count").alias(nulls_alias),
            )

        before = count_rows_and_nulls(
            self._raw, "original_rows", "missing_cells_before"
        )
        after = count_rows_and_nulls(
            cleaned_tables, "cleaned_rows", "missing_cells_after"
        )
        return before.join(after, "dataset").select(
            *("dataset", "original_rows", "cleaned_rows"),
            (F.col("original_rows") - F.col("cleaned_rows")).alias("removed_rows"),
            *("missing_cells_before", "missing_cells_after"),
        )

    def audit_log(self, summary: DataFrame | None = None) -> DataFrame:
        """Return one row per cleaning action, with the count of removed rows, or of imputed cells and the median used.

        Pass an existing `summary` to avoid recomputing the duplicate counts.
        """
        blocked_entries = (
            self._raw["products"]
            .where(F.col("product_id").isin(self._blocked))
            .groupBy(
                *alias_columns(
                    dataset=F.lit("products"),
                    action=F.lit("remove_product_id"),
                    detail=F.col("product_id"),
                )
            )
            .agg(F.count("*").alias("removed"))
        )
        if summary is None:
            duplicate_counts = duplicate_rows(self._filled).select(
                "dataset", F.col("duplicate_rows").alias("removed")
            )
        else:
            removals = summary.select("dataset", "removed_rows").union(
                blocked_entries.select("dataset", -F.col("removed"))
            )
            duplicate_counts = removals.groupBy("dataset").agg(
                F.sum("removed_rows").alias("removed")
            )
        dedup_entries = duplicate_counts.where(F.col("removed") > 0).withColumns(
            {"action": F.lit("drop_duplicates"), "detail": F.lit("all_columns")}
        )
        return union_all([blocked_entries, dedup_entries, self._imputations()]).fillna(
            0, ["removed", "filled"]
        )

    def _imputations(self) -> DataFrame:
        def build_audit_entry(rule: Imputation, median: float | None) -> Column:
            is_global = rule.category is None
            return F.struct(
                *alias_columns(
                    dataset=F.lit("products"),
                    action=F.lit(
                        "impute_global_median"
                        if is_global
                        else "impute_category_median"
                    ),
                    detail=F.lit(rule.column),
                    filled=F.count_if(
                        rule.applies() & F.isnull(rule.column) & (median is not None)
                    ),
                    median_value=F.lit(median).cast("double"),
                    taken=(F.count_if(rule.applies()) > 0) | is_global,
                )
            )

        entries = F.array(
            *(build_audit_entry(rule, median) for rule, median in self._medians.items())
        )
        return self._products.select(F.inline(entries)).where("taken").drop("taken")
