"""Detect duplicate rows and columns. Comparisons are null-safe, and strings must match exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import percent_half_even, total
from marketmill.operators.duplicates import count_copies
from marketmill.operators.joins import union_all
from marketmill.operators.profiling.cells import (
    PAIR_ID,
    ColumnPairs,
    ColumnPair,
    Tables,
    group_by_dataset,
    union_or_empty,
)


def duplicate_rows(tables: Tables) -> DataFrame:
    """Return each table's row count, and its duplicate count and percentage excluding first occurrences."""
    agg_exprs = alias_columns(
        row_count=total("_copies"), duplicate_rows=total("_copies") - F.count("*")
    )
    counts = union_all(
        count_copies(df, "_copies").agg(F.lit(name).alias("dataset"), *agg_exprs)
        for name, df in tables.items()
    )
    return counts.withColumn(
        "duplicate_pct", percent_half_even("duplicate_rows", "row_count")
    )


def duplicate_columns(tables: Tables) -> DataFrame:
    """Count mismatched rows for each pair of same-typed columns in a table, flagging pairs with none as duplicates."""
    pairs = ColumnPairs(tables, lambda a, b: a.data_type == b.data_type)

    def count_mismatches(table_pairs: Sequence[ColumnPair]) -> DataFrame:
        counts_sql = ", ".join(
            f"struct({pair.id}, count_if(NOT {pair.a.sql} <=> {pair.b.sql}))"
            for pair in table_pairs
        )
        return tables[table_pairs[0].dataset].selectExpr(
            f"inline(array({counts_sql})) AS ({PAIR_ID}, differing_rows)"
        )

    per_table = map(count_mismatches, group_by_dataset(pairs.pairs).values())
    mismatch_counts = union_or_empty(
        pairs.spark, per_table, f"{PAIR_ID} int, differing_rows bigint"
    )
    return pairs.per_pair(mismatch_counts, ["differing_rows"]).withColumn(
        "is_duplicate", F.col("differing_rows") == 0
    )
