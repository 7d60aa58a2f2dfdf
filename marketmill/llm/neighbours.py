"""Approximate nearest neighbours by cosine similarity, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of random-hyperplane hashes. A query starts at its longest matching prefix, then shortens
the prefix in all trees together, one bit at a time, adding candidates at each step. The search stops once a vector
as similar as the current k-th best would have been found with the target probability, so the search cost adapts to
the data without tuning.

Vectors are randomly partitioned into segments of bounded size, each with its own forest, so duplicate vectors are
spread evenly. Queries run against every segment in blocks, and the top matches are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketmill.llm.frames import store
from marketmill.llm.ragged import Ragged, concat_ranges
from marketmill.runtime import shuffle_partitions

HASH_BITS = 32
ROW_BITS = 22
MAX_TREES = 1 << (63 - HASH_BITS - ROW_BITS)

# Smaller segments would increase parallelism, but each search would scan most of the segment's rows.
MIN_SEGMENT_ROWS = 4096


def _normalize_vectors(column: pa.ChunkedArray) -> np.ndarray:
    vectors = (
        Ragged.of_lists(column.combine_chunks())
        .values.astype(np.float64)
        .reshape(len(column), -1)
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class LSHForest:
    """An LSH index of unit vectors. All trees are stored in one sorted array of bit-packed (tree, hash, row) keys."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._vectors = vectors
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS), np.float32
        )
        self._entries = (
            self.hash_strings(vectors) << ROW_BITS | np.arange(len(vectors))
        ).ravel()
        self._entries.sort()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash in each tree, prefixed with the tree index."""
        vectors_f32 = vectors.astype(np.float32)
        bits = np.stack(
            [
                np.packbits(vectors_f32 @ planes > 0, axis=1).view(">u4")[:, 0]
                for planes in self._planes
            ]
        )
        return np.arange(len(bits))[:, None] << HASH_BITS | bits

    def _longest_match(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the hashes' insertion points and the length of the longest prefix shared with an index entry."""
        positions = np.searchsorted(self._entries, hashes << ROW_BITS)
        adjacent_hashes = (
            self._entries.take([positions - 1, positions], mode="clip") >> ROW_BITS
        )
        return positions, HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()

    def search(
        self,
        query: np.ndarray,
        hashes: np.ndarray,
        exclude_mask: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows found outside `exclude_mask` and their cosine scores, breaking ties by lowest row."""
        seen = exclude_mask.copy()
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        lows, max_prefix_len = self._longest_match(hashes)
        highs = lows
        for prefix_len in range(max_prefix_len, -1, -1):
            prefixes = hashes >> (HASH_BITS - prefix_len)
            suffix_bits = HASH_BITS - prefix_len + ROW_BITS
            new_lows, new_highs = np.searchsorted(
                self._entries, [prefixes << suffix_bits, prefixes + 1 << suffix_bits]
            )
            new_positions = concat_ranges(
                np.append(new_lows, highs),
                np.append(lows - new_lows, new_highs - highs),
            )
            if not len(new_positions):
                continue
            lows, highs, unseen = new_lows, new_highs, ~seen
            seen[self._entries[new_positions] & (1 << ROW_BITS) - 1] = True
            rows = np.flatnonzero(seen & unseen)

            # Unlike a matrix product, this sums every row in the same order, so that equal vectors tie exactly.
            cosines = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, cosines)
            if len(top_rows) >= k:
                kth_score = np.partition(scores, -k)[-k]
                top_rows = top_rows[scores >= kth_score]
                scores = scores[scores >= kth_score]
                bit_collision_prob = 1 - math.acos(min(max(kth_score, -1), 1)) / math.pi
                if (1 - bit_collision_prob**prefix_len) ** len(hashes) <= 1 - recall:
                    break
        order = np.lexsort((top_rows, -scores))[:k]
        return top_rows[order], scores[order]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select finite, non-zero vectors with non-null ids, adding `dimension` and a `row_no` to spread duplicates."""
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return store(
        valid_df.withColumns(
            {"dimension": F.size("vector"), "row_no": F.monotonically_increasing_id()}
        )
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("row_no"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _group_by_tile(df: DataFrame, segment: Column, block: Column) -> GroupedData:
    """Group by tile with a fixed partition count, because tiles are compute-heavy relative to their size in bytes."""
    tiled = df.withColumn("segment", segment).withColumn("block", block)
    tile_keys = ("dimension", "segment", "block")
    return tiled.repartition(shuffle_partitions(df), *tile_keys).groupBy(*tile_keys)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 128,
    segment_rows: int = 32_768,
    block_queries: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` nearest vectors as `query_id`, 1-based `rank`, `vec_id` and cosine similarity `score`.

    Every vector is indexed, and each true neighbour is found with probability at least `recall`. Scores are exact,
    in double precision, and ties are broken by the smaller id. A query never matches a vector with the same id or a
    different dimension, and returns fewer than `k` rows only if there are no more candidates.

    Rows are skipped if their id is null, or their vector is null, all zero, or has a null or non-finite component.
    Duplicate vectors are separate candidates; queries with the same id share one ranking. Other columns are ignored,
    and empty input produces an empty result.
    """
    if not (0 < trees < MAX_TREES and 0 < segment_rows <= 1 << ROW_BITS - 1):
        raise ValueError(
            f"at most {MAX_TREES - 1} trees and {1 << ROW_BITS - 1} rows per segment are possible"
        )
    valid_vectors = _select_valid_vectors(vectors, id_column, vector_column)
    valid_queries = _select_valid_vectors(
        queries.select(id_column, vector_column).distinct(), id_column, vector_column
    )
    num_vectors = valid_vectors.count()
    num_segments = max(
        1,
        math.ceil(num_vectors / segment_rows),
        min(num_vectors // MIN_SEGMENT_ROWS, shuffle_partitions(vectors)),
    )
    num_blocks = max(1, math.ceil(valid_queries.count() / block_queries))
    result_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(segment) and len(block)):
            return result_schema.empty_table()
        segment = segment.sort_by("id")
        ids = segment["id"].to_numpy()
        query_vectors = _normalize_vectors(block["vector"])
        forest = LSHForest(_normalize_vectors(segment["vector"]), trees, seed)
        results = []
        query_hashes = forest.hash_strings(query_vectors).T
        for query_id, query, hashes in zip(
            block["id"].to_numpy(), query_vectors, query_hashes, strict=True
        ):
            rows, scores = forest.search(query, hashes, ids == query_id, k, recall)
            results.append((np.full(len(rows), query_id), ids[rows], scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            schema=result_schema,
        )

    vector_groups = _group_by_tile(
        valid_vectors,
        _hash_partition_id(num_segments),
        _explode_partition_ids(num_blocks),
    )
    query_groups = _group_by_tile(
        valid_queries,
        _explode_partition_ids(num_segments),
        _hash_partition_id(num_blocks),
    )
    matches = vector_groups.cogroup(query_groups).applyInArrow(
        search_segment, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
