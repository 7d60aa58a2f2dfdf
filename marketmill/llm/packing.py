"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups of a few thousand, and each group is packed independently. A group of
that size has enough short documents to fill the gaps left by long ones, so no global sort is needed.
"""

import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.bpe import ENCODER_SLICE_BYTES, BytePairEncoder
from marketmill.llm.frames import doc_id, store
from marketmill.llm.kernels import Columns, map_groups, map_texts, broadcast_model
from marketmill.llm.ragged import Ragged, concat_ranges, run_offsets

PIECE_SCHEMA = (
    "doc_id long, doc_no long, start long, length long, ids_crc32 long, doc_tokens long"
)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in. Return each item's bin and offset within that bin.

    The bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree,
    so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _tokenize(
    docs: DataFrame,
    encoder: Broadcast,
    capacity: int,
    end_id: int,
    id_type: np.dtype | None,
) -> DataFrame:
    """Tokenize documents and split them into pieces. If `id_type` is set, include `ids` serialized with that dtype."""
    with_ids = id_type is not None

    def encode_and_split(texts: Ragged, batch: pa.RecordBatch) -> Columns:
        ids = encoder.value.encode(texts)
        ids = Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )
        counts = -(-ids.lengths // capacity)
        rows = np.repeat(np.arange(len(ids)), counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * capacity
        pieces = Ragged(
            ids.values.astype("<i4", copy=False),
            np.append(ids.offsets[rows] + starts, len(ids.values)),
        )
        checksums = [zlib.crc32(pieces[i]) for i in range(len(pieces))]
        doc_keys = batch.select(["doc_id", "doc_no"]).take(rows).columns
        columns = [*doc_keys, starts, pieces.lengths, checksums, ids.lengths[rows]]
        return (
            [*columns, pieces.with_values(pieces.values.astype(id_type)).to_binary()]
            if with_ids
            else columns
        )

    numbered_docs = docs.select(
        doc_id(),
        F.monotonically_increasing_id().alias("doc_no"),
        F.col("text").alias("text"),
    )
    return map_texts(
        numbered_docs,
        encode_and_split,
        PIECE_SCHEMA + (", ids binary" if with_ids else ""),
        ENCODER_SLICE_BYTES,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    group_size: int = 4096,
    with_ids: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its `sequence_id` and `offset`.

    Each document is tokenized and terminated with `end_id`. Only documents longer than `capacity` are split, into
    full pieces and a remainder. Each piece has `doc_id`, `start` and `length` within the document, `doc_tokens`, its
    `ids` and their CRC-32 as little-endian int32 values. If `with_ids` is false, `ids` is not shuffled or returned.

    A null or empty text yields only the end token. Rows with null or duplicate ids are packed normally and
    distinguished by `doc_no`. Pieces of equal length are packed in input order. Other columns are dropped, and empty
    input produces an empty result. Sequence ids are unique but not consecutive.
    """
    encoder = BytePairEncoder(tokenizer_file)
    # Store and shuffle token ids in the smallest dtype that fits the vocabulary, usually two bytes.
    id_type = np.min_scalar_type(max(encoder.largest_id, end_id)) if with_ids else None
    pieces = store(
        _tokenize(
            docs, broadcast_model(docs.sparkSession, encoder), capacity, end_id, id_type
        )
    )
    num_groups = max(1, math.ceil(pieces.count() / group_size))
    passthrough_cols = pieces.drop("ids").columns

    def pack_groups(batch: pa.RecordBatch) -> Columns:
        group, length, doc_no, start = (
            batch[name].to_numpy() for name in ("group", "length", "doc_no", "start")
        )
        order = np.lexsort((start, doc_no, -length, group))
        bins, offsets = np.empty((2, len(order)), np.int64)
        for group_start, group_stop in pairwise(run_offsets(group)):
            rows = order[group_start:group_stop]
            bins[rows], offsets[rows] = first_fit(length[rows].tolist(), capacity)
        columns = [
            *batch.select(passthrough_cols).columns,
            bins * num_groups + group,
            offsets,
        ]
        return (
            [*columns, Ragged.of_bytes(batch["ids"]).view(id_type).to_lists()]
            if with_ids
            else columns
        )

    with_group = pieces.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), "doc_no", "start"), F.lit(num_groups))
    )
    schema = f"{PIECE_SCHEMA}, sequence_id long, offset long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_groups(with_group, "group", pack_groups, schema)


def build_padded_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble `pack_documents` output into sequences with `input_ids`, `n_tokens` and `piece_offsets` for masking.

    Each sequence is padded to `capacity`, unless its length is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.flatten("parts.ids"), F.array_repeat(F.lit(pad_id), pad_length)
        ).alias("input_ids"),
        "n_tokens",
        F.col("parts.offset").alias("piece_offsets"),
    )
