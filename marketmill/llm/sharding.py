"""Partition documents into shards of similar byte size with a histogram sort, using only built-in Spark functions.

Each pass scans all keys and counts the exact bytes between candidate boundaries (probes), which are refined until
every splitter is within tolerance of its target. The documents are then shuffled once. Each shard consists of
several independently sorted key ranges, so even a small number of shards can use the whole cluster.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.llm.frames import Workspace, store, unpack_row, pack_row
from marketmill.runtime import shuffle_partitions

# The number of key ranges scales with the data within these bounds, which also cap the size of collected histograms.
RANGE_BYTES = 256 << 20
MIN_RANGES, MAX_RANGES = 256, 32_768

PROBES_PER_SPLITTER = 16

# Wide enough for a 64-bit key followed by its tiebreak bits.
KEY_TYPE = "decimal(38,0)"
TIEBREAK_BITS = 56

# The lowest tiebreak bits are used to salt duplicate rows when a splitter must fall between them.
COPY_BITS = 24


def _array_literal(values: Sequence[int], data_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{data_type}>")


def _bisect_right(boundaries: Sequence[int], key: Column) -> Column:
    """Count the sorted boundaries less than or equal to `key` using binary search."""
    boundary_array = _array_literal(boundaries, KEY_TYPE)

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


@dataclass(frozen=True)
class Histogram:
    """Non-empty cells (bins) between probes, in key order, with cumulative row and byte counts at each edge."""

    lowest: list[int]
    highest: list[int]
    rows_below: list[int]
    bytes_below: list[int]

    @classmethod
    def count(cls, sizes: DataFrame, probes: Sequence[int]) -> "Histogram":
        cells = sizes.groupBy(_bisect_right(probes, F.col("key")).alias("cell")).agg(
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
            F.count("*").alias("rows"),
            F.sum("size").alias("bytes"),
        )
        stats = cells.toArrow().sort_by("cell").to_pydict()
        totals = (
            list(accumulate(stats[name], initial=0)) for name in ("rows", "bytes")
        )
        return cls(
            list(map(int, stats["lowest"])), list(map(int, stats["highest"])), *totals
        )

    def rows_in(self, cell: int) -> int:
        return self.rows_below[cell + 1] - self.rows_below[cell]

    def cell_at(self, target: float) -> int:
        return bisect_right(self.bytes_below, target) - 1

    def nearest_edge(self, target: float) -> int:
        cell = self.cell_at(target)
        return min(
            cell, cell + 1, key=lambda edge: abs(self.bytes_below[edge] - target)
        )

    def missed_cells(self, targets: Sequence[float], max_error: float) -> Counter[int]:
        """Count the targets in each cell that are more than `max_error` bytes from both edges."""
        missed = (
            target
            for target in targets
            if abs(self.bytes_below[self.nearest_edge(target)] - target) > max_error
        )
        return Counter(map(self.cell_at, missed))

    def refined_probes(self, targets: Sequence[float], max_error: float) -> list[int]:
        """Return the next probes, or [] if every target is within `max_error` of an edge or in a single-key cell."""
        probes = set()
        for cell, count in self.missed_cells(targets, max_error).items():
            width, steps = (
                self.highest[cell] - self.lowest[cell],
                count * PROBES_PER_SPLITTER,
            )
            if width:
                probes.update(
                    self.lowest[cell] + 1 + width * step // steps
                    for step in range(1, steps)
                )
        if probes:
            for cell in map(self.cell_at, targets):
                probes.update(self.lowest[cell : cell + 2])
        return sorted(probes)


@dataclass(frozen=True)
class RangePlan:
    """The lower bound of each key range except the first, and each range's starting slot within its shard."""

    per_shard: int
    splitters: list[int]
    first_slots: list[int]
    blocked_by_ties: bool


def _plan_ranges(keyed: DataFrame, num_shards: int, tolerance: float) -> RangePlan:
    with Workspace(keyed.sparkSession) as workspace:
        sizes = workspace.store(keyed.select("key", "size"))
        histogram = Histogram.count(sizes, [])
        total_bytes = histogram.bytes_below[-1]
        if not total_bytes:
            return RangePlan(1, [], [0], blocked_by_ties=False)
        ranges_per_shard = math.ceil(
            min(max(total_bytes / RANGE_BYTES, MIN_RANGES), MAX_RANGES) / num_shards
        )
        targets = [
            total_bytes * i / (num_shards * ranges_per_shard)
            for i in range(1, num_shards * ranges_per_shard)
        ]
        max_error = tolerance * total_bytes / (num_shards * ranges_per_shard)
        while probes := histogram.refined_probes(targets, max_error):
            histogram = Histogram.count(sizes, probes)
    edges = [
        edge
        for edge in map(histogram.nearest_edge, targets)
        if edge < len(histogram.lowest)
    ]
    rows_below = [histogram.rows_below[edge] for edge in [0, *edges]]
    first_slots = [
        rows - rows_below[i - i % ranges_per_shard] for i, rows in enumerate(rows_below)
    ]
    blocked_by_ties = any(
        histogram.rows_in(cell) > 1
        for cell in histogram.missed_cells(targets, max_error)
    )
    return RangePlan(
        ranges_per_shard,
        [histogram.lowest[edge] for edge in edges],
        first_slots,
        blocked_by_ties,
    )


def _break_ties(keyed: DataFrame) -> DataFrame:
    """Salt each key's low bits with a hash of the row position. Materialize the result so retries see the same keys."""
    num_salts = F.lit(1 << COPY_BITS)
    key = (
        F.col("key")
        - F.pmod("key", num_salts)
        + F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_salts)
    )
    return store(keyed.withColumn("key", key.cast(KEY_TYPE)))


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `size` (the text's UTF-8 byte length plus one), `shard` and `slot` (zero-based position within the shard).

    Rows are ordered by the optional integer `key`, nulls first, then by a hash of id and text. The hash randomizes
    the corpus order and lets a hot key, a large source or a group of duplicates span shards. Each splitter deviates
    from its target by at most `tolerance` times the range size or, failing that, half a document. If this requires
    splitting rows with the same id and text, row position breaks the tie, at the cost of materializing the table.
    A null text has size 1. Shards may be empty, and empty input produces empty output.

    `docs` is read twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_prefix = (
        F.lit(0) if key is None else F.coalesce(key.cast("long"), F.lit(-(1 << 63)))
    )
    key = key_prefix.cast(KEY_TYPE) * (1 << TIEBREAK_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id", "text"), 64 - TIEBREAK_BITS
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keyed = pack_row(docs, key.alias("key"), size.alias("size"))
    plan = _plan_ranges(keyed, num_shards, tolerance)
    if plan.blocked_by_ties:
        keyed = _break_ties(keyed)
        plan = _plan_ranges(keyed, num_shards, tolerance)

    row_index = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "row.doc_id"))
        - 1
    )
    with_range = keyed.withColumn("range", _bisect_right(plan.splitters, F.col("key")))
    # Ranges are equal in size, so round-robin assignment balances partitions better than hash partitioning.
    partitioned = with_range.repartitionById(
        shuffle_partitions(docs), F.col("range")
    ).withColumn("place", row_index)
    return unpack_row(
        partitioned,
        "size",
        F.floor(F.col("range") / plan.per_shard).cast("int").alias("shard"),
        (
            F.get(_array_literal(plan.first_slots, "long"), "range") + F.col("place")
        ).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `shard_by_bytes` output to a new directory as Parquet, partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
