"""Row numbers, ranks, running sums and lags that scale to groups of any size.

A standard window sends a whole group to one task, and an unpartitioned window does so with the whole table. These
functions instead range-partition the rows into similarly sized buckets (slices), using sampled bounds. The rows
are shuffled once, with one task per bucket. Only the group containing a bound can continue into the next bucket, so
each bucket carries over a single row of state, which is small enough to embed in the query plan.

Sort columns may be numbers, strings, dates or timestamps without a time zone; nulls sort last. `order_by` should
identify rows uniquely: tied rows stay in the same bucket, but their order is nondeterministic.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from marketmill.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    count_true,
    alias_columns,
    quoted,
)
from marketmill.operators.joins import union_all, with_group_aggregates
from marketmill.runtime import checkpoint, shuffle_partitions

SLICE_COLUMN = "_slice"

# Smaller buckets do not justify the overhead of a task.
MIN_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 30

# Selecting rows by position sorts only the buckets that contain them, so use many buckets even on a small cluster.
SELECTION_BUCKETS = 256


class SortKey(NamedTuple):
    name: str
    descending: bool = False

    @property
    def order(self) -> Column:
        return (F.desc_nulls_last if self.descending else F.asc_nulls_last)(
            quoted(self.name)
        )

    def follows(self, other: Column) -> Column:
        """Return whether the row's value sorts after `other`, assuming the two differ."""
        value = as_column(self.name)
        return F.coalesce(
            value < other if self.descending else value > other, value.isNull()
        )


Order = Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    return SortKey(name, descending=True)


def _array_literal(values: Iterable[str | None], data_type: DataType) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>").cast(
        ArrayType(data_type)
    )


class _RangeBuckets:
    """Range buckets over `df`, which is scanned several times. `rows` adds SLICE_COLUMN; bucket `n` ends at `bounds[n]`."""

    def __init__(
        self,
        df: DataFrame,
        order_by: Order,
        partition_by: Sequence[str],
        max_buckets: int,
    ):
        self.partition_by = partition_by
        self.keys = [
            SortKey(key) if isinstance(key, str) else key
            for key in (*partition_by, *order_by)
        ]
        self.count = df.count()
        self.bounds = self._sample_bounds(df, max_buckets)
        self._columns = {
            name: _array_literal(
                (bound[name] for bound in self.bounds), df.schema[name].dataType
            )
            for name, _ in self.keys
        }
        self.rows = df.withColumn(SLICE_COLUMN, self._bounds_before())

    def _sample_bounds(self, df: DataFrame, max_buckets: int) -> list[Row]:
        num_buckets = min(max_buckets, self.count // MIN_SLICE_ROWS)
        if num_buckets < 2:
            return []
        sample_size = num_buckets * SAMPLES_PER_SLICE
        sample = df.select(*(quoted(name) for name, _ in self.keys)).sample(
            min(sample_size / self.count, 1.0), seed=0
        )
        sorted_sample = sample.orderBy(*(key.order for key in self.keys)).limit(
            3 * sample_size
        )
        rows = sorted_sample.selectExpr(
            *(f"string({name}) AS {name}" for name in map(quoted, sample.columns))
        ).collect()
        return list(
            dict.fromkeys(
                rows[len(rows) * index // num_buckets]
                for index in range(1, num_buckets)
            )
        )

    def _bounds_before(self) -> Column:
        """Count the bounds that sort before the row, using binary search."""

        def advance(count: Column, step: Column) -> Column:
            is_after = F.lit(False)
            for key in reversed(self.keys):
                bound = self.bound(key.name, count + step - 1)
                is_after = F.when(
                    as_column(key.name).eqNullSafe(bound), is_after
                ).otherwise(key.follows(bound))
            return F.when(
                (count + step <= len(self.bounds)) & is_after, count + step
            ).otherwise(count)

        steps = [
            1 << bit for bit in reversed(range(max(len(self.bounds).bit_length(), 1)))
        ]
        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def bound(self, name: str, bucket_id: Column) -> Column:
        return F.get(self._columns[name], bucket_id)

    def in_group_of_bound(self, bucket_id: Column) -> Column:
        key_matches = (
            as_column(name).eqNullSafe(self.bound(name, bucket_id))
            for name in self.partition_by
        )
        return all_of([bucket_id.between(0, len(self.bounds) - 1), *key_matches])

    def window(self) -> WindowSpec:
        order = (key.order for key in self.keys[len(self.partition_by) :])
        return Window.partitionBy(SLICE_COLUMN, *self.partition_by).orderBy(*order)

    def exchanged(self) -> DataFrame:
        """Shuffle bucket `n` into partition `n`, so that applying `window` leaves the table globally sorted."""
        return self.rows.repartitionById(len(self.bounds) + 1, F.col(SLICE_COLUMN))


def with_running_sums(
    df: DataFrame,
    sums: Mapping[str, ColumnOrName],
    order_by: Order,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in `sums`. Values must be non-null."""
    buckets = _RangeBuckets(
        checkpoint(df), order_by, partition_by, shuffle_partitions(df)
    )
    boundary_groups = buckets.rows.where(buckets.in_group_of_bound(F.col(SLICE_COLUMN)))
    totals = boundary_groups.groupBy(SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    totals_by_bucket = (
        {row[SLICE_COLUMN]: row for row in totals.collect()} if buckets.bounds else {}
    )
    group_keys = [bound[: len(partition_by)] for bound in buckets.bounds]

    def running_sum(name: str) -> Column:
        offsets = []
        data_type = totals.schema[name].dataType
        for bucket_id, group_key in enumerate(group_keys):
            carry = (
                offsets[-1]
                if bucket_id and group_keys[bucket_id - 1] == group_key
                else 0
            )
            offsets.append(
                carry
                + (
                    totals_by_bucket[bucket_id][name]
                    if bucket_id in totals_by_bucket
                    else 0
                )
            )
        prev_bucket = F.col(SLICE_COLUMN) - 1
        offset = F.when(
            buckets.in_group_of_bound(prev_bucket),
            F.get(_array_literal(map(str, offsets), data_type), prev_bucket),
        )
        local_sum = F.sum(sums[name]).over(
            buckets.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (local_sum + F.zeroifnull(offset)).cast(data_type).alias(name)

    return buckets.exchanged().select(*map(quoted, df.columns), *map(running_sum, sums))


def with_lag(
    df: DataFrame,
    column: str,
    name: str,
    order_by: Order,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the value of `column` from the group's previous row, or null for its first row. The result is sorted."""
    if not {column, descending(column)} & {*order_by, *partition_by}:
        order_by = [*order_by, column]
    buckets = _RangeBuckets(
        checkpoint(df), order_by, partition_by, shuffle_partitions(df)
    )
    prev_bucket = F.col(SLICE_COLUMN) - 1
    crosses_boundary = F.lag(SLICE_COLUMN).over(
        buckets.window()
    ).isNull() & buckets.in_group_of_bound(prev_bucket)
    lagged = F.when(crosses_boundary, buckets.bound(column, prev_bucket)).otherwise(
        F.lag(column).over(buckets.window())
    )
    return buckets.exchanged().select(*map(quoted, df.columns), lagged.alias(name))


def with_row_number(
    df: DataFrame, name: str, order_by: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based row number within each group."""
    return with_running_sums(df, {name: F.lit(1)}, order_by, partition_by)


def with_rank(
    df: DataFrame, column: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank by descending value, nulls last. Ties share a rank and leave a gap.

    Only the distinct values are sorted. `df` is scanned twice, so checkpoint it if it is expensive to compute.
    """
    keys = [*partition_by, column]
    tie_counts = df.groupBy(*keys).agg(F.count("*").alias("_ties"))
    cumulative_counts = with_running_sums(
        tie_counts, {"_so_far": "_ties"}, [descending(column)], partition_by
    )
    ranked = with_group_aggregates(df, cumulative_counts, keys, size="_ties")
    return ranked.withColumn(name, F.col("_so_far") - F.col("_ties") + 1).drop(
        "_so_far", "_ties"
    )


def collect_rows_at(
    df: DataFrame, order_by: Order, get_positions: Callable[[int], Iterable[int]]
) -> list[Row]:
    """Collect a few rows of the sorted table, at the zero-based positions given by `get_positions(row_count)`.

    Per-bucket counts locate the rows, and only their buckets are shuffled. `df` is scanned several times.
    """
    buckets = _RangeBuckets(
        df, order_by, (), max(shuffle_partitions(df), SELECTION_BUCKETS)
    )
    sizes = (
        dict(buckets.rows.groupBy(SLICE_COLUMN).count().collect())
        if buckets.bounds
        else {0: buckets.count}
    )
    offsets = list(
        accumulate(
            (sizes.get(bucket_id, 0) for bucket_id in range(len(buckets.bounds) + 1)),
            initial=0,
        )
    )
    locations = []
    for position in get_positions(offsets[-1]):
        bucket_id = bisect_right(offsets, position) - 1
        locations.append((bucket_id, position - offsets[bucket_id] + 1))

    candidates = buckets.rows.where(
        F.col(SLICE_COLUMN).isin([bucket_id for bucket_id, _ in locations])
    )
    numbered = candidates.withColumn("_place", F.row_number().over(buckets.window()))
    matches = numbered.where(
        F.col("_place").isin([row_number for _, row_number in locations])
    ).collect()
    rows_by_location = {(row[SLICE_COLUMN], row["_place"]): row for row in matches}
    return [rows_by_location[location] for location in locations]


def with_ntiles(
    df: DataFrame, scores: Mapping[str, Column], key: str, num_tiles: int
) -> DataFrame:
    """Add SQL's `ntile(num_tiles)` for each score, ordered by ascending value, nulls first, then by the unique key.

    Values are compared as doubles. Only the last row of each tile is collected, and rows are assigned to tiles by
    comparison with these cutoffs, which avoids a global sort or a join.
    """
    checkpointed_df = checkpoint(df)
    values = [
        F.coalesce(value.cast("double"), F.lit(-math.inf)) for value in scores.values()
    ]
    key_col = F.col(key)

    def get_cutoff_positions(unpivoted_count: int) -> list[int]:
        row_count = unpivoted_count // len(scores)
        tile_size, remainder = divmod(row_count, num_tiles)
        ends = [
            tile * tile_size + min(tile, remainder) - 1
            for tile in range(1, min(num_tiles, row_count))
        ]
        return [
            score_index * row_count + end
            for score_index in range(len(scores))
            for end in ends
        ]

    unpivoted_df = checkpointed_df.select(
        F.posexplode(F.array(*values)).alias("score", "value"), key_col.alias("key")
    )
    cutoffs = collect_rows_at(
        unpivoted_df, ["score", "value", "key"], get_cutoff_positions
    )

    def exceeds_cutoff(cutoff: Row) -> Column:
        value = values[cutoff.score]
        return (value > cutoff.value) | (value == cutoff.value) & (key_col > cutoff.key)

    return checkpointed_df.withColumns(
        {
            name: 1
            + count_true(
                exceeds_cutoff(cutoff)
                for cutoff in cutoffs
                if cutoff.score == score_index
            )
            for score_index, name in enumerate(scores)
        }
    )


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows, with `position` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `position`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle, so skewed groups are not a problem.
    """
    position = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def with_top_flags(
    df: DataFrame, orders: Mapping[str, Column], key: str, n: int
) -> DataFrame:
    """Add a boolean column flagging the top `n` rows for each sort order, breaking ties by ascending key.

    `df` is scanned once per flag, so checkpoint it if it is expensive to compute.
    """
    top_rows = union_all(
        df.orderBy(order, key)
        .limit(n)
        .select(*alias_columns(flag=F.lit(name), key=F.col(key)))
        for name, order in orders.items()
    ).collect()
    return df.withColumns(
        {
            name: F.col(key).isin([row.key for row in top_rows if row.flag == name])
            for name in orders
        }
    )
