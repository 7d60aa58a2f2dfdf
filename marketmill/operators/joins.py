"""Join and union helpers that tolerate data skew."""

from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from marketmill.functions.columns import quoted
from marketmill.runtime import checkpoint

# For rows of keys and a few statistics, this is tens of megabytes, excluding string data.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 32 * 2**20

MAX_HOT_KEYS = 1_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: Collection[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with at most one row per join key.

    Key columns listed in `match_nulls` use null-safe equality. Set `broadcast` only for a table that is known
    to be small, for instance from `is_broadcastable`.

    Otherwise Spark either auto-broadcasts the table or splits the skewed partition across tasks. That skew join
    optimization applies only when both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning, so it is skipped when the table is an aggregate on the same key. Adding the key's hash
    to the join condition gives the join its own partitioning, so the split is always possible.
    """
    keys = {
        f"_key_{index}": rows.schema[name]
        for index, name in enumerate([on] if isinstance(on, str) else on)
    }
    table = table.withColumnsRenamed({key.name: alias for alias, key in keys.items()})
    conditions = [
        f"{quoted(key.name)} {'<=>' if key.nullable and key.name in match_nulls else '='} {alias}"
        for alias, key in keys.items()
    ]
    if broadcast:
        table = F.broadcast(table)
    else:
        left_keys = ", ".join(quoted(key.name) for key in keys.values())
        right_keys = ", ".join(
            f"try_cast({alias} AS {key.dataType.simpleString()})"
            for alias, key in keys.items()
        )
        conditions.insert(0, f"xxhash64({left_keys}) = xxhash64({right_keys})")
    return rows.join(table, F.expr(" AND ".join(conditions)), how).drop(*keys)


def with_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: Sequence[str], size: str
) -> DataFrame:
    """Join each row to its group's aggregates, like an unbounded window. Null keys also form a group.

    `aggregates` has one row per key, with the group's row count in the column `size`. If it is too large to
    broadcast, only the hot keys are broadcast: their rows avoid the shuffle, and no remaining group has more
    than 0.1% of all rows. `rows` is then read twice, so checkpoint it if it is expensive to compute.
    """
    join = partial(lookup, on=key, match_nulls=key)
    aggregates = checkpoint(aggregates)
    if is_broadcastable(aggregates):
        return join(rows, aggregates, broadcast=True)
    hot_groups = checkpoint(aggregates.orderBy(F.desc(size)).limit(MAX_HOT_KEYS))
    remaining_rows = join(rows, hot_groups, how="left_anti", broadcast=True)
    return join(rows, hot_groups, how="inner", broadcast=True).unionByName(
        join(remaining_rows, aggregates)
    )


def is_broadcastable(summary: DataFrame) -> bool:
    """Return whether a table is within the broadcast row and byte limits. Runs an action, so checkpoint it first."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    lengths = [
        f"zeroifnull(octet_length(string({quoted(field.name)})))"
        for field in summary.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    row_count, text_bytes = summary.selectExpr(
        "count(*)", f"zeroifnull(sum({' + '.join(['0L', *lengths])}))"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries)
    return unioned.selectExpr(
        *(f"max({name}) AS {name}" for name in map(quoted, unioned.columns))
    )
