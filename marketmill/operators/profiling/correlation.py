"""Correlation between the numeric columns of each table. Each pair uses the rows where both values are non-null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import correlation
from marketmill.operators.joins import MAX_BROADCAST_ROWS, lookup
from marketmill.operators.ordering import with_running_sums
from marketmill.operators.profiling.cells import (
    COLUMN_ID,
    PAIR_ID,
    ColumnPairs,
    ColumnPair,
    Tables,
    group_by_dataset,
    choose_sql,
    repeat_rows,
    union_or_empty,
)
from marketmill.runtime import checkpoint, run_concurrently


def numeric_pairs(tables: Tables) -> ColumnPairs:
    return ColumnPairs(tables, lambda a, b: a.is_numeric and b.is_numeric)


def pearson_matrix(tables: Tables) -> DataFrame:
    """Compute Pearson's r for each column pair, or null if either column is constant over the pair's rows."""
    pairs = numeric_pairs(tables)
    agg_exprs = alias_columns(pair_count=F.count("*"), pearson_r=correlation("x", "y"))
    return pairs.per_pair(
        pairs.values("double").groupBy(PAIR_ID).agg(*agg_exprs), ["pair_count"]
    )


def spearman_matrix(tables: Tables) -> DataFrame:
    """Compute Spearman's rho for each column pair, ranking within the pair's rows and averaging tied ranks."""
    pairs = numeric_pairs(tables)
    actions = {
        name: partial(_rank_correlations, tables[name], table_pairs)
        for name, table_pairs in group_by_dataset(pairs.pairs).items()
    }
    per_table = run_concurrently(pairs.spark, actions).values()
    correlations = union_or_empty(
        pairs.spark, per_table, f"{PAIR_ID} int, pair_count bigint, spearman_rho double"
    )
    return pairs.per_pair(correlations, ["pair_count"])


def _rank_correlations(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Compute Spearman's rho for all column pairs of one table, sorting and joining each column only once.

    A value's rank depends on which rows are null in the other column of the pair, so every distinct value
    gets a separate rank for each paired column.
    """
    columns = list(
        dict.fromkeys(column for pair in pairs for column in (pair.a, pair.b))
    )
    values_df = df.selectExpr(
        *(
            f"double({column.sql}) AS value_{index}"
            for index, column in enumerate(columns)
        )
    )
    ranks = checkpoint(_mean_ranks(values_df))
    distinct_counts = dict(ranks.groupBy(COLUMN_ID).count().collect())
    for index, name in enumerate(values_df.columns):
        column_ranks = ranks.where(F.col(COLUMN_ID) == index).selectExpr(
            f"value AS {name}", f"ranks AS ranks_{index}"
        )
        values_df = lookup(
            values_df,
            column_ranks,
            name,
            broadcast=distinct_counts.get(index, 0) <= MAX_BROADCAST_ROWS,
        )

    pair_indices = {
        pair.id: (columns.index(pair.a), columns.index(pair.b)) for pair in pairs
    }
    x = choose_sql(
        PAIR_ID,
        {pair_id: f"ranks_{a}[{b - 1}]" for pair_id, (a, b) in pair_indices.items()},
        "double",
    )
    y = choose_sql(
        PAIR_ID,
        {pair_id: f"ranks_{b}[{a}]" for pair_id, (a, b) in pair_indices.items()},
        "double",
    )
    ranked = (
        repeat_rows(values_df, PAIR_ID, pair_indices)
        .selectExpr(PAIR_ID, f"{x} AS x", f"{y} AS y")
        .dropna()
    )
    return ranked.groupBy(PAIR_ID).agg(
        *alias_columns(pair_count=F.count("*"), spearman_rho=correlation("x", "y"))
    )


def _mean_ranks(df: DataFrame) -> DataFrame:
    """Compute the average `ranks` for each column index and distinct value.

    The array holds one rank per other column, in column order, over the rows where that column is non-null.
    """
    names_by_index = dict(enumerate(df.columns))
    slots = range(len(names_by_index) - 1)

    def paired_column_sql(slot: int) -> str:
        return choose_sql(
            COLUMN_ID,
            {index: names_by_index[slot + (slot >= index)] for index in names_by_index},
            "double",
        )

    tie_counts = (
        repeat_rows(df, COLUMN_ID, names_by_index)
        .groupBy(
            COLUMN_ID,
            F.expr(f"{choose_sql(COLUMN_ID, names_by_index, 'double')} AS value"),
        )
        .agg(
            *(
                F.expr(f"count({paired_column_sql(slot)}) AS ties_{slot}")
                for slot in slots
            )
        )
        .where("value IS NOT NULL")
    )
    cumulative_counts = with_running_sums(
        tie_counts,
        {f"so_far_{slot}": f"ties_{slot}" for slot in slots},
        ["value"],
        [COLUMN_ID],
    )
    ranks_sql = ", ".join(f"so_far_{slot} - (ties_{slot} - 1) / 2" for slot in slots)
    return cumulative_counts.selectExpr(
        COLUMN_ID, "value", f"array({ranks_sql}) AS ranks"
    )
