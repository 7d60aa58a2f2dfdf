"""Build word shingle sets and compute their MinHash signatures and exact intersection sizes."""

import numpy as np

from marketmill.llm.hashing import hash_windows, mix64
from marketmill.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from marketmill.llm.words import Words, lower_ascii

SHINGLE_BATCH_SIZE = 4096


def build_shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = Words.of(lower_ascii(texts)).hashes()
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    offsets = lengths_to_offsets(words.lengths + padding)
    hashes = hash_windows(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0), width
    )
    shingles = Ragged(hashes, offsets).cut(
        offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1])
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[run_offsets(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def compute_minhash_tokens(sets: Ragged, num_perm: int, seed: int) -> np.ndarray:
    """Return a hash of each set's minimum element under each of `num_perm` random permutations."""
    keys = mix64(sets.values).astype(np.uint32)
    non_empty = np.flatnonzero(sets.lengths)
    multipliers = (
        mix64(
            mix64(np.full(num_perm, seed)) + np.arange(num_perm, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    min_hashes = np.zeros((num_perm, len(sets)), np.uint32)
    starts = sets.offsets[non_empty]
    for i, multiplier in enumerate(multipliers):
        min_hashes[i, non_empty] = np.minimum.reduceat(keys * multiplier, starts)
    return mix64(min_hashes.T)


def pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a square matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    order = np.argsort(sets.values)
    postings = Ragged(sets.rows[order], run_offsets(sets.values[order]))
    shared = np.flatnonzero(postings.lengths > 1)
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared), SHINGLE_BATCH_SIZE):
        batch = postings.take(shared[start : start + SHINGLE_BATCH_SIZE])
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[batch.values, batch.rows] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
