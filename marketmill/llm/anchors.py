"""Minimizer-based suffix sampling for finding duplicate substrings without false negatives.

Each position has a seed: the hash of the symbols starting there. A window's anchor (its minimizer) is the position
of the smallest seed among its first `reach` positions. This depends only on the window's content, so identical
windows have anchors at the same offset, and adjacent windows usually share an anchor. It is therefore enough to sort
the suffixes at anchors, about 2 / `reach` of all positions, and compare the surrounding context of those that tie.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import Workspace, doc_id, text_digest
from marketmill.llm.hashing import mix64
from marketmill.llm.kernels import Columns, map_groups, map_partitions, iter_text_slices
from marketmill.llm.ragged import Ragged, run_offsets
from marketmill.llm.spans import span

WINDOW_BATCH_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Anchors for a slice of texts. Each anchor's windows lie within its segment, [`starts`, `stops`).

    In periodic text, one anchor represents a run of identical segments, and `stretches` holds the offset from the
    first segment to the last.
    """

    rows: np.ndarray
    positions: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    stretches: np.ndarray

    def where(self, selector: np.ndarray) -> "Anchors":
        return Anchors(*(column[selector] for column in self))

    def listed_in(self, position_lists: pa.Array, offsets: np.ndarray) -> "Anchors":
        """Keep anchors whose text-relative position appears in that text's entry in `position_lists`."""
        allowed = Ragged.of_lists(position_lists)
        return self.where(
            np.isin(self.positions, allowed.values + offsets[allowed.rows])
        )


def find_anchors(
    symbols: Ragged,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    window: int,
    reach: int,
) -> Anchors:
    """Find the anchors of all windows of `window` symbols. `hash_fn` returns a seed for each position in an array."""
    results = [np.zeros((3, 0), np.int64)]
    for batch_start in range(0, len(symbols.values) - window + 1, WINDOW_BATCH_SIZE):
        batch = symbols.values[
            batch_start : batch_start + WINDOW_BATCH_SIZE + window - 1
        ]
        seeds = hash_fn(batch)[: len(batch) - window + reach]
        rolling_min = seeds & ~POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = run_offsets(rolling_min)[:-1]
        positions = (rolling_min[run_starts] & POSITION_MASK).view(np.int64)
        results.append(
            np.stack(
                [
                    batch_start + run_starts,
                    batch_start + positions,
                    seeds[positions].view(np.int64),
                ]
            )
        )
    results = np.concatenate(results, axis=1)
    run_starts, positions, seeds = results[:, run_offsets(results[1])[:-1]]

    rows = symbols.row_of(positions)
    starts = np.maximum(run_starts, symbols.offsets[rows])
    stops = np.minimum(
        np.append(run_starts, len(symbols.values))[1:] + window - 1,
        symbols.offsets[rows + 1],
    )
    anchors = Anchors(rows, positions, seeds, starts, stops, np.zeros_like(rows)).where(
        stops - starts >= window
    )
    return _merge_periodic_anchors(anchors, symbols.values)


def _merge_periodic_anchors(anchors: Anchors, symbols: np.ndarray) -> Anchors:
    """Collapse each run of consecutive anchors with identical segments into its first anchor."""
    starts = anchors.starts
    lengths = anchors.stops - anchors.starts
    is_duplicate = np.zeros(len(starts) + 1, bool)
    is_duplicate[1:-1] = np.all(
        [
            column[1:] == column[:-1]
            for column in (anchors.rows, anchors.seeds, lengths)
        ],
        axis=0,
    )
    for first, last in np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(
        -1, 2
    ):
        run_symbols = symbols[starts[first] : anchors.stops[last]]
        period = starts[first + 1] - starts[first]
        mismatches = starts[first] + np.flatnonzero(
            run_symbols[:-period] != run_symbols[period:]
        )
        n_before_start, n_before_stop = np.searchsorted(
            mismatches, [starts[first:last], anchors.stops[first:last]]
        )
        is_duplicate[first + 1 : last + 1] = n_before_start == n_before_stop
    run_bounds = np.flatnonzero(~is_duplicate)
    return anchors.where(run_bounds[:-1])._replace(
        stretches=starts[run_bounds[1:] - 1] - starts[run_bounds[:-1]]
    )


class SortedStrings:
    """Lexicographically sorted strings with their longest common prefix (LCP) array.

    This represents a compressed trie in array form: the strings are the leaves, and an internal node at depth `d`
    is a maximal run of leaves with a common prefix of at least `d` symbols.
    """

    def __init__(self, strings: Ragged, *, backwards: bool = False):
        self.lengths = strings.lengths
        width = int(self.lengths.max()) + 1
        padded = np.zeros((len(strings), width), strings.values.dtype.newbyteorder(">"))
        value_mask = np.arange(width) < self.lengths[:, None]
        if backwards:
            padded[:, ::-1][value_mask[:, ::-1]] = strings.values
        else:
            padded[value_mask] = strings.values
        order = np.argsort(padded.view(f"S{width * padded.itemsize}").ravel())
        padded = padded[order]
        is_mismatch = padded[1:] != padded[:-1]
        is_mismatch[:, -1] = True
        self._shared = np.concatenate([[0], is_mismatch.argmax(axis=1)])
        self._places = np.argsort(order)

    def nodes(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Return the ID of each selected string's shallowest trie ancestor that is at least `depth` symbols deep."""
        return np.cumsum(self._shared < depth)[self._places[rows]]


def group_equal_windows(
    left_context: SortedStrings, right_context: SortedStrings, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group identical windows of `window` symbols around anchors, one anchor offset at a time.

    Yields the indices of anchors with a window at that offset, the window's index within each anchor's segment, and
    its group ID. Two windows are equal if and only if they map to the same trie node on both sides of the anchor.
    """
    for offset in range(int(left_context.lengths.max()) + 1):
        rows = np.flatnonzero(
            (left_context.lengths >= offset)
            & (right_context.lengths >= window - offset)
        )
        node_keys = right_context.nodes(
            rows, window - offset
        ) << 32 | left_context.nodes(rows, offset)
        yield rows, left_context.lengths[rows] - offset, np.unique(
            node_keys, return_inverse=True
        )[1]


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text with its `digest`, lowest document ID and row count."""
    digests_df = docs.select(text_digest(), doc_id())
    return digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )


def _has_multiple_locations(seeds: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """Flag rows whose seed occurs at more than one distinct location. Rows must be sorted by seed."""
    offsets = run_offsets(seeds)
    return np.repeat(
        np.minimum.reduceat(locations, offsets[:-1])
        < np.maximum.reduceat(locations, offsets[:-1]),
        np.diff(offsets),
    )


def find_texts_with_shared_seeds(
    docs: DataFrame,
    texts_df: DataFrame,
    anchor_fn: Callable[[Ragged], tuple[Anchors, np.ndarray]],
    workspace: Workspace,
    *,
    within_text: bool,
) -> DataFrame:
    """Return the distinct texts that may contain a duplicate substring, with their `text` and anchor `positions`.

    An anchor is kept only if its seed occurs in another text or, with `within_text`, at another anchor in the same
    text. Otherwise its suffix is known to be unique. `anchor_fn` returns the anchors and text offsets for a slice.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            text_keys = batch["owner"].to_numpy()
            is_first_copy = np.isin(
                np.arange(len(text_keys)), np.unique(text_keys, return_index=True)[1]
            )
            slice_results = []
            for rows, slice_texts in iter_text_slices(batch["text"]):
                anchors, offsets = anchor_fn(slice_texts)
                anchors = anchors.where(is_first_copy[rows][anchors.rows])
                positions = anchors.positions - offsets[anchors.rows]
                slice_results.append(
                    [
                        anchors.seeds,
                        text_keys[rows][anchors.rows],
                        positions,
                        anchors.stretches,
                    ]
                )
            batch_anchors = np.concatenate(slice_results, axis=1)
            seeds, text_keys, positions, stretches = batch_anchors[
                :, np.argsort(batch_anchors[0])
            ]
            # If a seed is already shared within this batch, only one row needs to keep it to match other batches.
            # Rehash the remaining rows to avoid partition skew from passages that occur in many documents.
            is_shared = (
                _has_multiple_locations(seeds, text_keys + positions * within_text)
                | (stretches > 0) & within_text
            )
            rehash_mask = is_shared.copy()
            rehash_mask[run_offsets(seeds)[:-1]] = False
            seeds[rehash_mask] = mix64(
                text_keys[rehash_mask] + positions[rehash_mask]
            ).view(np.int64)
            yield seeds, text_keys, positions, is_shared

    def filter_shared_anchors(batch: pa.RecordBatch) -> Columns:
        seeds, text_keys, positions, is_shared = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        keep_mask = is_shared | _has_multiple_locations(
            seeds, text_keys + positions * within_text
        )
        return text_keys[keep_mask], positions[keep_mask]

    text_key = F.xxhash64("digest").alias("owner")
    corpus_df = docs.select(text_digest(), F.col("text").alias("text"))
    schema = "seed long, owner long, position int, shared boolean"
    seeds_df = map_partitions(corpus_df.select(text_key, "text"), extract_seeds, schema)
    shared_anchors_df = map_groups(
        seeds_df, "seed", filter_shared_anchors, "owner long, position int"
    )
    positions_df = shared_anchors_df.groupBy("owner").agg(
        F.collect_set("position").alias("positions")
    )
    candidates_df = workspace.store(
        texts_df.select("*", text_key).join(positions_df, "owner")
    )
    return corpus_df.dropDuplicates(["digest"]).join(candidates_df, "digest")


def collect_spans_by_text(
    texts_df: DataFrame, occurrences_df: DataFrame, window: int
) -> DataFrame:
    """Return the distinct texts that have exact copies or duplicate substrings, with the substrings' `spans`.

    Each occurrence is a segment at `start`, where `first` and `last` index the outermost windows to remove. These
    are less than one window apart, so the span covers everything between them, plus the periodic `stretch`.
    """
    start = F.col("start") + F.col("first")
    stop = F.col("start") + F.col("last") + F.col("stretch") + window
    spans_df = occurrences_df.groupBy("digest").agg(
        F.collect_list(span(start, stop)).alias("spans")
    )
    return texts_df.join(spans_df, "digest", "left").where(
        "copies > 1 OR spans IS NOT NULL"
    )
