"""Remove passages that also occur in an earlier document, using a partitioned word-level suffix tree.

The tree indexes the suffixes that start at anchors (see `anchors`). Variable-length prefixes partition them into
groups that fit in task memory: a prefix is extended while too many suffixes share it. Each group is an independent
subtree. Its deep internal nodes represent repeats, which are maximally extended to the left using each leaf's left
context. Subtrees compare the actual words rather than their hashes.
"""

import numpy as np
import pyarrow as pa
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
from marketmill.llm.frames import (
    Workspace,
    join_stored_table,
    store,
    text_digest,
    unpack_row,
    pack_row,
)
from marketmill.llm.hashing import hash_windows
from marketmill.llm.kernels import Columns, map_groups, map_texts, make_text_udf
from marketmill.llm.ragged import Ragged, lengths_to_offsets
from marketmill.llm.spans import SPANS_TYPE, Spans, full_text_spans
from marketmill.llm.words import Words
from marketmill.operators.joins import lookup, union_all

PREFIX_GROWTH = 3


def _head_words(window: int) -> int:
    """Return the minimum number of words from a window's anchor to its end."""
    return window // 2 + 1


def _find_anchored_suffixes(
    docs: DataFrame, texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return suffixes that may occur in another text, truncated after their last window, with their left context."""
    head_len = _head_words(window)

    def locate_anchors(words: Words) -> tuple[Anchors, np.ndarray]:
        anchors = find_anchors(
            words.hashes(),
            lambda chunk: hash_windows(chunk, head_len),
            window,
            window - head_len + 1,
        )
        return anchors, words.offsets

    def extract_suffixes(batch_texts: Ragged, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch_texts)
        anchors, offsets = locate_anchors(words)
        anchors = anchors.listed_in(batch["positions"], offsets)
        return [
            *batch.select(["digest", "first_id"]).take(anchors.rows).columns,
            anchors.starts - offsets[anchors.rows],
            anchors.stretches,
            words.phrases(anchors.starts, anchors.positions).to_strings(),
            words.phrases(anchors.positions, anchors.stops).to_strings(),
        ]

    candidates = find_texts_with_shared_seeds(
        docs,
        texts,
        lambda chunk: locate_anchors(Words.of(chunk)),
        workspace,
        within_text=False,
    )
    schema = "digest binary, first_id long, start int, stretch int, before string, suffix string"
    return map_texts(candidates, extract_suffixes, schema).withColumn(
        "leaf", F.unhex(F.md5(F.concat_ws("\n", "before", "suffix")))
    )


def _split_by_prefix(
    leaves: DataFrame, max_prefix_len: int, group_size: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each leaf a `group` based on its shortest prefix shared by at most `group_size` leaves.

    Return the grouped leaves and those whose group is still oversized at `max_prefix_len` words (None if there are none).
    """
    groups, prefix_len = [], 0
    while prefix_len < max_prefix_len:
        prefix_len = min(max(1, prefix_len * PREFIX_GROWTH), max_prefix_len)
        leaves = leaves.withColumn(
            "group", F.xxhash64(F.substring_index("suffix", " ", prefix_len))
        )
        oversized = workspace.store(
            leaves.groupBy("group")
            .count()
            .where(F.col("count") > group_size)
            .select("group")
        )
        if oversized.isEmpty():
            return union_all([*groups, leaves]), None
        groups.append(join_stored_table(leaves, oversized, "group", "left_anti"))
        leaves = join_stored_table(leaves, oversized, "group", "left_semi")
    return union_all(groups), leaves


def _find_earliest_in_subtrees(groups: DataFrame, window: int) -> DataFrame:
    """For each window of each leaf, find the minimum id under the same internal node with the same left context."""

    def find_earliest_ids(batch: pa.RecordBatch) -> Columns:
        contexts, suffixes = (
            Words.of(Ragged.of_bytes(batch[name])).numbers()
            for name in ("before", "suffix")
        )
        first_ids = batch["first_id"].to_numpy()
        offsets = lengths_to_offsets(contexts.lengths + suffixes.lengths - window + 1)
        earliest = np.empty(offsets[-1], np.int64)
        subtree = SortedStrings(suffixes)
        for rows, window_indices, group_ids in group_equal_windows(
            SortedStrings(contexts, backwards=True), subtree, window
        ):
            min_ids = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, group_ids, first_ids[rows])
            earliest[offsets[rows] + window_indices] = min_ids[group_ids]
        return batch["leaf"], Ragged(earliest, offsets).to_lists()

    return map_groups(
        groups, "group", find_earliest_ids, "leaf binary, earliest array<long>"
    )


def _find_earliest_in_oversized_subtrees(leaves: DataFrame, window: int) -> DataFrame:
    """Find the minimum id per window in subtrees too large for one task, by exploding them to one row per window."""
    words = F.split(F.trim(F.concat_ws(" ", "before", "suffix")), " ")
    digests = F.transform(
        F.sequence(F.lit(1), F.size("words") - window + 1),
        lambda start: F.unhex(
            F.md5(F.array_join(F.slice("words", start, window), " "))
        ),
    )
    indexed_digests = F.posexplode(digests).alias("number", "window")
    windows = leaves.withColumn("words", words).select(
        "leaf", "first_id", indexed_digests
    )
    min_ids = windows.groupBy("window").agg(F.min("first_id").alias("smallest"))
    sorted_windows = F.array_sort(F.collect_list(F.struct("number", "smallest")))
    return (
        lookup(windows, min_ids, "window")
        .groupBy("leaf")
        .agg(sorted_windows["smallest"].alias("earliest"))
    )


def _find_passages(docs: DataFrame, window: int, group_size: int) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(distinct_texts(docs))
        suffixes = workspace.store(
            _find_anchored_suffixes(docs, texts, window, workspace)
        )
        leaves = workspace.store(
            suffixes.groupBy("leaf", "before", "suffix").agg(
                F.min("first_id").alias("first_id")
            )
        )

        groups, oversized = _split_by_prefix(
            leaves, _head_words(window), group_size, workspace
        )
        earliest = _find_earliest_in_subtrees(groups, window)
        if oversized is not None:
            earliest = earliest.unionByName(
                _find_earliest_in_oversized_subtrees(oversized, window)
            )

        is_duplicate = F.transform(
            "earliest", lambda min_id: min_id < F.col("first_id")
        )
        repeats = lookup(suffixes, earliest, "leaf", "inner").where(
            F.array_min("earliest") < F.col("first_id")
        )
        repeat_bounds = {
            "first": F.array_position(is_duplicate, True) - 1,
            "last": F.size("earliest")
            - F.array_position(F.reverse(is_duplicate), True),
        }
        return store(
            collect_spans_by_text(texts, repeats.withColumns(repeat_bounds), window)
        )


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, group_size: int = 4096
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and always against the original input. Replaces
    `text` with the remaining words and their whitespace, and adds `n_words`, `n_removed` and `removed_spans` (in
    word offsets). `group_size` is the maximum number of suffixes per subtree.

    Null texts stay null, and texts shorter than `min_words` are unchanged. Repeats within a document or between rows
    with the same id are kept. Rows with a null id are left unchanged and excluded from matching. Empty input
    produces empty output.
    """

    def remove_spans(texts: Ragged, raw_spans: pa.Array) -> Columns:
        words = Words.of(texts)
        spans = Spans.merged(raw_spans, words.offsets).at_least(min_words)
        removed = Ragged(spans.mask(), words.offsets)
        return (
            words.only(~removed.values).to_strings(),
            words.counts,
            removed.sums(),
            spans.to_lists(),
        )

    passages = _find_passages(
        docs.where(F.col("doc_id").isNotNull()), min_words, group_size
    )
    doc_id = F.col("row.doc_id")
    first_id = F.col("first_id")
    spans_to_remove = F.when(doc_id > first_id, full_text_spans()).when(
        doc_id == first_id, F.col("spans")
    )
    remove_udf = make_text_udf(
        remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    deduplicated = lookup(pack_row(docs, text_digest()), passages, "digest").withColumn(
        "result", remove_udf("row.text", spans_to_remove)
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("result.text")).alias("text")
    return unpack_row(
        deduplicated, text, "result.n_words", "result.n_removed", "result.removed_spans"
    )
