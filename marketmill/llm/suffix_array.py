"""Remove repeated byte substrings using a sparse suffix array built by distributed prefix doubling.

The array indexes the suffixes that start at anchors (see `anchors`). Initial ranks are hashes of short blocks. Each
iteration sorts and reranks the pairs (rank at position, rank at position + offset) in Spark, doubling the offset.
Suffixes are pruned as soon as they are unique. When another doubling would exceed the threshold, a final step pairs
each rank with its surrounding bytes to rank the substrings of exactly that length at every position.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.anchors import (
    Anchors,
    SortedStrings,
    distinct_texts,
    group_equal_windows,
    find_anchors,
    collect_spans_by_text,
    find_texts_with_shared_seeds,
)
from marketmill.llm.frames import Workspace, store, text_digest, unpack_row, pack_row
from marketmill.llm.hashing import (
    LOW_BYTE_MASKS,
    read_uint64_windows,
    hash_spans,
    hash_windows,
    mix64,
)
from marketmill.llm.kernels import Columns, map_groups, map_texts, make_text_udf
from marketmill.llm.ragged import Ragged
from marketmill.llm.spans import SPANS_TYPE, Spans, full_text_spans
from marketmill.operators.joins import lookup


def _head_bytes(window: int, block_bytes: int) -> int:
    """Return the length of the head, the prefix ranked by doubling. The rest of the window is for anchor selection."""
    head_len = 2 * block_bytes
    while 2 * head_len <= window * 2 // 3:
        head_len *= 2
    return head_len


def _find_anchored_suffixes(
    docs: DataFrame,
    texts: DataFrame,
    window: int,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return suffixes whose first block is not unique, with the head's initial `ranks` and surrounding bytes."""
    head_len = _head_bytes(window, block_bytes)

    def hash_seeds(data: np.ndarray) -> np.ndarray:
        read_width = min(block_bytes, 8)
        return hash_windows(
            mix64(read_uint64_windows(data) & LOW_BYTE_MASKS[read_width]),
            block_bytes,
            read_width,
        )

    def locate_anchors(batch_texts: Ragged) -> tuple[Anchors, np.ndarray]:
        return (
            find_anchors(batch_texts, hash_seeds, window, window - head_len + 1),
            batch_texts.offsets,
        )

    def extract_suffixes(batch_texts: Ragged, batch: pa.RecordBatch) -> Columns:
        anchors, offsets = locate_anchors(batch_texts)
        anchors = anchors.listed_in(batch["positions"], offsets)
        block_starts = (
            anchors.positions[:, None] + np.arange(0, head_len, block_bytes)
        ).ravel()
        ranks = hash_spans(
            batch_texts.values, block_starts, block_starts + block_bytes
        ).view(np.int64)
        return [
            batch["digest"].take(anchors.rows),
            anchors.starts - offsets[anchors.rows],
            anchors.stretches,
            Ragged(
                ranks, np.arange(0, len(ranks) + 1, head_len // block_bytes)
            ).to_lists(),
            anchors.positions - anchors.starts,
            batch_texts.cut(anchors.starts, anchors.stops).to_binary(),
        ]

    candidates = find_texts_with_shared_seeds(
        docs, texts, locate_anchors, workspace, within_text=True
    )
    schema = "digest binary, start int, stretch int, ranks array<long>, lead int, segment binary"
    segment_columns = {
        "leaf": F.unhex(F.md5("segment")),
        "before": F.substring("segment", 1, F.col("lead")),
        "after": F.substring("segment", F.col("lead") + head_len + 1, window),
    }
    return (
        map_texts(candidates, extract_suffixes, schema)
        .withColumns(segment_columns)
        .drop("lead", "segment")
    )


def _rerank(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Sort the (`left`, `right`) pairs and add their `rank` and number of `ties`, dropping unique pairs.

    Equal pairs are aggregated first, so a frequent pair contributes only one row to the sort.
    """
    pair_counts = pairs.groupBy("left", "right").agg(
        F.sum("weight").alias("found"), F.count("*").alias("ties")
    )
    sorted_pairs = pair_counts.where("found > 1").drop("found").orderBy("left", "right")
    ranks = workspace.store(
        sorted_pairs.withColumn("rank", F.monotonically_increasing_id())
    )
    return lookup(pairs, ranks, ["left", "right"], "inner")


def _rank_by_prefix_doubling(
    leaves: DataFrame, num_blocks: int, workspace: Workspace
) -> DataFrame:
    """Compute the `rank` of the full head for each leaf whose head is not unique."""
    while True:
        num_blocks //= 2
        pair_fields = (
            f"{n} AS block, ranks[{2 * n}] AS left, ranks[{2 * n + 1}] AS right"
            for n in range(num_blocks)
        )
        pairs = F.inline(
            F.array(*(F.expr(f"struct({fields})") for fields in pair_fields))
        )
        ranked = _rerank(leaves.select("leaf_no", "weight", pairs), workspace)
        if num_blocks == 1:
            return ranked.select("leaf_no", "rank", "ties")
        ranks = F.array(
            *(
                F.max(F.when(F.col("block") == n, F.col("rank")))
                for n in range(num_blocks)
            )
        )
        leaf_ranks = ranked.groupBy("leaf_no", "weight").agg(
            ranks.alias("ranks"), F.count("*").alias("tied_blocks")
        )
        leaves = workspace.store(leaf_ranks.where(F.col("tied_blocks") == num_blocks))


def _resolve_ties_locally(tied: DataFrame, context_len: int) -> DataFrame:
    """Find each leaf's `first` and `last` repeated window, for ranks whose leaves fit in a single task."""

    def find_repeated_windows(batch: pa.RecordBatch) -> Columns:
        ranks = Ragged(batch["rank"].to_numpy(), np.arange(len(batch) + 1))
        sort_keys = pc.binary_join_element_wise(
            ranks.to_binary().cast(pa.binary()), batch["after"].cast(pa.binary()), b""
        )
        before = SortedStrings(Ragged.of_bytes(batch["before"]), backwards=True)
        after = SortedStrings(Ragged.of_bytes(sort_keys))
        weights = batch["weight"].to_numpy()
        first = np.full(len(batch), context_len)
        last = np.full(len(batch), -1)
        for rows, window_indices, group_ids in group_equal_windows(
            before, after, ranks.values.itemsize + context_len
        ):
            is_repeated = np.bincount(group_ids, weights[rows])[group_ids] > 1
            rows = rows[is_repeated]
            window_indices = window_indices[is_repeated]
            first[rows], last[rows] = np.minimum(
                first[rows], window_indices
            ), np.maximum(last[rows], window_indices)
        matched = np.flatnonzero(last >= 0)
        return batch["leaf"].take(matched), first[matched], last[matched]

    leaves = tied.select("rank", "leaf", "weight", "before", "after")
    return map_groups(
        leaves, "rank", find_repeated_windows, "leaf binary, first int, last int"
    )


def _resolve_ties_by_sorting(
    tied: DataFrame, context_len: int, workspace: Workspace
) -> DataFrame:
    """Like `_resolve_ties_locally`, but for oversized rank groups, using a distributed sort with one row per window."""
    window_indices = F.explode(
        F.sequence(F.lit(0), F.length("before") + F.length("after") - context_len)
    )
    context = F.substring(F.concat("before", "after"), F.col("number") + 1, context_len)
    right = F.struct(
        (F.length("before") - F.col("number")).alias("lead"), context.alias("around")
    )
    pair = F.col("rank").alias("left"), right.alias("right")
    windows = tied.withColumn("number", window_indices).select(
        "leaf", "number", "weight", *pair
    )
    return (
        _rerank(windows, workspace)
        .groupBy("leaf")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
    )


def _find_repeats(
    docs: DataFrame, window: int, block_bytes: int, group_size: int
) -> DataFrame:
    head_len = _head_bytes(window, block_bytes)
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(distinct_texts(docs))
        suffixes = workspace.store(
            _find_anchored_suffixes(docs, texts, window, block_bytes, workspace)
        )
        weight = F.sum(F.when(F.col("stretch") > 0, 2).otherwise(1)).alias("weight")
        leaf_weights = suffixes.groupBy("leaf", "ranks").agg(weight)
        leaves = workspace.store(
            leaf_weights.withColumn("leaf_no", F.monotonically_increasing_id())
        )
        ranks = workspace.store(
            _rank_by_prefix_doubling(leaves, head_len // block_bytes, workspace)
            .join(leaves.drop("ranks"), "leaf_no")
            .drop("leaf_no")
        )

        contexts = suffixes.select("leaf", "before", "after").dropDuplicates(["leaf"])
        is_oversized = F.col("ties") > group_size
        repeated = _resolve_ties_locally(
            contexts.join(ranks.where(~is_oversized), "leaf"), window - head_len
        )
        if not ranks.where(is_oversized).isEmpty():
            oversized = workspace.store(
                contexts.join(ranks.where(is_oversized), "leaf")
            )
            repeated = repeated.unionByName(
                _resolve_ties_by_sorting(oversized, window - head_len, workspace)
            )
        return store(
            collect_spans_by_text(
                texts, lookup(suffixes, repeated, "leaf", "inner"), window
            )
        )


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    block_bytes: int = 32,
    group_size: int = 4096,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Matches never cross
    document boundaries. Adds `n_bytes`, `n_removed`, the merged `removed_spans` and `kept_bytes`, which is binary
    because a span can end mid-character. `block_bytes` is the initial block size for prefix doubling, and
    `group_size` is the maximum number of equally ranked suffixes compared in one task.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Ids are ignored, so duplicate
    rows count as repeats of each other. Empty input produces empty output.
    """
    if not 0 < 2 * block_bytes <= min_bytes:
        raise ValueError("min_bytes must hold at least two blocks")

    def remove_spans(texts: Ragged, raw_spans: pa.Array) -> Columns:
        spans = Spans.merged(raw_spans, texts.offsets).at_least(min_bytes)
        kept_bytes = texts.where(~spans.mask())
        return (
            texts.lengths,
            texts.lengths - kept_bytes.lengths,
            spans.to_lists(),
            kept_bytes.to_binary(),
        )

    repeats = _find_repeats(docs, min_bytes, block_bytes, group_size)
    spans_to_remove = F.when(F.col("copies") > 1, full_text_spans()).otherwise(
        F.col("spans")
    )
    remove_udf = make_text_udf(
        remove_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
    joined = lookup(pack_row(docs, text_digest()), repeats, "digest")
    return unpack_row(
        joined.withColumn("result", remove_udf("row.text", spans_to_remove)), "result.*"
    )
