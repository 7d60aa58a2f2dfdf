"""Recommend data types, table layout and constraints. Most functions take the output of `column_statistics`.

Column names are matched by case-insensitive substring, so "id" also matches "width".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import flag, alias_columns
from marketmill.functions.text import contains_any_ignore_case
from marketmill.operators.discovery.relations import ColumnLink
from marketmill.operators.joins import lookup
from marketmill.operators.profiling.cells import (
    NUMERIC_KINDS,
    ColumnPairs,
    Tables,
    select_columns,
    list_columns,
)
from marketmill.runtime import literal_table

CATEGORY_RATIO_THRESHOLD = 0.5
SPLIT_WORDS_THRESHOLD = 1.5
SELECTIVITY_THRESHOLD = 0.01
INDEX_RATIO_THRESHOLD = 0.1

# Column name keywords that indicate how a column is used.
GEOGRAPHIC_WORDS = ("zip_code", "state", "city")
FILTER_WORDS = ("date", "status", "category")
QUANTITY_WORDS = ("price", "amount", "freight", "quantity", "count")


def type_advice(statistics: DataFrame) -> DataFrame:
    """Suggest a narrower type that fits each column's values, and flag text that may contain multiple fields."""
    is_categorical = F.isnotnull("word_total") & (
        F.col("distinct_ratio") < CATEGORY_RATIO_THRESHOLD
    )
    narrow_type = (
        F.when(is_categorical, "category")
        .when(F.col("fits_float32"), "float32")
        .otherwise(_narrowest_integer_type())
    )
    avg_word_count = F.try_divide("word_total", "non_null_count")
    return statistics.select(
        "dataset",
        "column_name",
        "distinct_ratio",
        *alias_columns(
            narrow_type=narrow_type,
            average_word_count=avg_word_count,
            split_candidate=flag(
                (avg_word_count > SPLIT_WORDS_THRESHOLD) & F.col("has_separator")
            ),
        ),
    )


def _narrowest_integer_type() -> Column:
    low = F.col("min_integer")
    high = F.col("max_integer")

    def fits_in_bits(bits: int) -> Column:
        signed_limit = 2 ** (bits - 1)
        return F.when(low >= 0, high < 2 * signed_limit).otherwise(
            (low >= -signed_limit) & (high < signed_limit)
        )

    bit_width = F.coalesce(
        *(F.when(fits_in_bits(bits), bits) for bits in (8, 16, 32)), F.lit(64)
    )
    return F.concat(F.when(low >= 0, "uint").when(low < 0, "int"), bit_width)


def suggest_layout(tables: Tables, statistics: DataFrame) -> DataFrame:
    """Suggest columns to index, sort, bucket or partition by, plus a composite for each (date, status) pair."""
    ratio = F.col("distinct_ratio")
    is_id = contains_any_ignore_case("column_name", "id")
    reasons = {
        "identifier": is_id,
        "high_cardinality": ratio > SELECTIVITY_THRESHOLD,
        "geographic": contains_any_ignore_case("column_name", *GEOGRAPHIC_WORDS),
        "filter": contains_any_ignore_case("column_name", *FILTER_WORDS),
    }
    advice = (
        F.when((ratio == 1) & is_id, "primary_key")
        .when(ratio == 1, "unique")
        .when(ratio > INDEX_RATIO_THRESHOLD, "index")
        .otherwise("composite_part")
    )
    single_column_advice = statistics.select(
        "dataset",
        *alias_columns(
            column_names=F.col("column_name"),
            cardinality_ratio=ratio,
            reasons=F.concat_ws(
                ",",
                *(F.when(condition, reason) for reason, condition in reasons.items()),
            ),
            advice=advice,
        ),
    )
    pairs = ColumnPairs(tables)
    composite_advice = [
        (pair.dataset, f"{date.name},{status.name}", "composite")
        for pair in pairs.pairs
        for date, status in ((pair.a, pair.b), (pair.b, pair.a))
        if date.is_named("date") and status.is_named("status")
    ]
    return single_column_advice.where(F.col("reasons") != "").unionByName(
        literal_table(
            pairs.spark,
            composite_advice,
            "dataset string, column_names string, advice string",
        ),
        allowMissingColumns=True,
    )


def infer_table_structure(statistics: DataFrame, inclusions: DataFrame) -> DataFrame:
    """Infer whether each column is nullable, unique or a primary key, and list its parent tables.

    A parent table has a column of the same name that contains all of this column's values.
    """
    parents = (
        inclusions.where(F.col("child_column") == F.col("parent_column"))
        .groupBy(
            *alias_columns(
                dataset=F.col("child_table"), column_name=F.col("child_column")
            )
        )
        .agg(
            F.array_join(F.sort_array(F.collect_list("parent_table")), ",").alias(
                "parent_tables"
            )
        )
    )
    nullable = F.col("null_count") > 0
    return statistics.join(
        F.broadcast(parents), ["dataset", "column_name"], "left"
    ).select(
        "dataset",
        "column_name",
        F.col("column_position").alias("position"),
        "data_type",
        nullable.alias("is_nullable"),
        "is_unique",
        (
            F.col("is_unique")
            & ~nullable
            & contains_any_ignore_case("column_name", "id")
        ).alias("is_primary_key"),
        "parent_tables",
    )


def select_constraint_columns(tables: Tables) -> Tables:
    """Prune the tables to the ID and quantity columns that `suggest_constraints` evaluates."""
    columns = (
        column
        for column in list_columns(tables)
        if column.is_named("id", *QUANTITY_WORDS)
    )
    return select_columns(tables, {(column.dataset, column.name) for column in columns})


def suggest_constraints(statistics: DataFrame) -> DataFrame:
    """Suggest constraints the data already satisfies: not_null and unique for IDs, non_negative for quantities."""
    is_id = contains_any_ignore_case("column_name", "id")
    is_quantity = F.col("kind").isin(*NUMERIC_KINDS) & contains_any_ignore_case(
        "column_name", *QUANTITY_WORDS
    )
    constraints = {
        "not_null": is_id & (F.col("null_count") == 0),
        "unique": is_id & F.col("is_unique"),
        "non_negative": is_quantity & ~flag(F.col("has_negative")),
    }
    satisfied = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in constraints.items()))
    )
    return statistics.select(
        "dataset", "column_name", F.explode(satisfied).alias("constraint_type")
    )


def suggest_denormalization(
    tables: Tables, relation: ColumnLink, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Suggest copying `columns` from parent to child if the parent has any of the child's `top_n` most frequent keys.

    Returns one row with the number of matched keys and child rows, or no rows if none match.
    """
    join_key = relation.column_a
    key_counts = (
        tables[relation.table_a]
        .select(join_key)
        .dropna()
        .groupBy(join_key)
        .count()
        .orderBy(F.desc("count"), join_key)
    )
    parent_keys = (
        tables[relation.table_b]
        .select(F.col(relation.column_b).alias(join_key))
        .distinct()
    )
    matched = lookup(
        parent_keys, key_counts.limit(top_n), join_key, "inner", broadcast=True
    )
    return matched.agg(
        *alias_columns(
            from_table=F.lit(relation.table_b),
            to_table=F.lit(relation.table_a),
            columns_to_add=F.lit(",".join(columns)),
            matched_keys=F.count("*"),
            matched_rows=F.sum("count"),
        )
    ).where(F.col("matched_keys") > 0)
