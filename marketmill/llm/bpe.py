"""Compute token counts and token IDs with vectorized byte-pair encoding (BPE).

A batch of pre-tokens is stored as one ragged array of symbols. Each iteration merges the lowest-ranked pair of every
pre-token at once. A pre-token is removed from the batch when no merge applies; its remaining symbols are its tokens.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketmill.llm.frames import with_struct_fields
from marketmill.llm.kernels import (
    Columns,
    iter_bounded_slices,
    broadcast_model,
    make_text_udf,
)
from marketmill.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from marketmill.llm.words import SPACE, build_byte_lookup, in_range, is_whitespace

NO_MERGE = np.iinfo(np.int32).max

# Use large slices because each distinct chunk is looked up only once per slice.
ENCODER_SLICE_BYTES = 3 << 20
MAX_CACHED_CHUNKS = 250_000
MERGE_BATCH_SYMBOLS = 1 << 17

# The only supported split pattern other than the ByteLevel pre-tokenizer's built-in regex.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Fast path: a run of lowercase Latin letters is a single pre-token that no supported normalizer changes.
PLAIN_CHUNK_PATTERN = "^ ?[a-zß-öø-ÿ]+$"
WORD_TERMINATORS = ".,;:!?#$%&*"


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping. Visible characters map to themselves, others to code points from U+0100."""
    extra_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != SPACE
            else next(extra_code_points)
        )
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    conditions = [
        model["type"] == "BPE",
        not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"],
        [split.get("pattern") for split in splits]
        == ([] if byte_level.get("use_regex") else [{"Regex": WORD_SPLIT_PATTERN}]),
        not normalizer
        or all(
            step in SUPPORTED_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        ),
    ]
    for token in spec["added_tokens"]:
        conditions.append(
            not any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        )
        conditions.append(
            not re.search(rf"[\s{re.escape(WORD_TERMINATORS)}]", token["content"])
        )
    if not all(conditions):
        raise ValueError(
            "only byte-level BPE tokenizers that split letters, digits and other signs are supported"
        )


def _split_into_chunks(texts: Ragged) -> Ragged:
    """Split texts at guaranteed pre-token boundaries: before whitespace and between a letter and punctuation."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace(data[1:]) & (data[:-1] > SPACE)
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes and must not be split from whitespace after it.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= ~in_range(data[:-3], "\xe1", "\xe3")
    punct_positions = (
        np.flatnonzero(
            in_range(data[1:], "!", "?") & in_range(data[:-1] | np.uint8(32), "a", "z")
        )
        + 1
    )
    is_boundary[punct_positions] = build_byte_lookup(WORD_TERMINATORS)[
        data[punct_positions]
    ]
    is_boundary[texts.offsets] = True
    return Ragged(data, np.flatnonzero(is_boundary))


def _build_mergeable_matrix(merges: list[list[str]], alphabet_size: int) -> np.ndarray:
    """Build a matrix where `[a, b]` is true if any rule merges a symbol ending in `a` with one starting with `b`."""
    boundary_pairs = np.array(
        [(ord(left[-1]), ord(right[0])) for left, right in merges], np.int64
    ).reshape(-1, 2)
    mergeable = np.zeros((alphabet_size, alphabet_size), bool)
    mergeable[tuple(boundary_pairs[boundary_pairs.max(axis=1) < alphabet_size].T)] = (
        True
    )
    return mergeable


def _drop_overlapping_matches(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping matches, as in `aaa`, by keeping every other consecutive position from the left."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, index, 0)
    )
    return positions[(index - run_start) & 1 == 0]


class BytePairEncoder:
    """BPE encoder that matches the `tokenizers` library for the same file, without adding BOS or EOS tokens.

    Relative paths are resolved against the directory in the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str):
        spec = json.loads(
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
        )
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        alphabet = _build_byte_alphabet()
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        # Before merging, pre-tokens use the byte alphabet, extended with one character per special token.
        self._letter_of_byte = np.array([ord(char) for char in alphabet], np.uint32)
        first_special = int(self._letter_of_byte.max()) + 1
        self._specials = {
            token["content"]: chr(first_special + n)
            for n, token in enumerate(spec["added_tokens"])
        }
        self._special_pattern = re.compile(
            "("
            + (
                "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
                or "(?!)"
            )
            + ")"
        )
        special_ids = [token["id"] for token in spec["added_tokens"]]
        self.largest_id = max([*vocabulary.values(), *special_ids])
        self._inner_ids, self._last_ids = (
            np.array(
                [
                    vocabulary.get(chr(code) + suffix, -1)
                    for code in range(first_special)
                ]
                + special_ids,
                np.int32,
            )
            for suffix in ("", word_suffix)
        )
        self._joinable = _build_mergeable_matrix(merges, len(self._inner_ids))
        self._splitter_spec = json.dumps(
            {**spec, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}
        )
        self._keeps_spaces = bool(self._pre_tokens(" "))
        self._known_chunks = pa.array([], pa.large_binary())
        self._known_ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def count(self, texts: Ragged) -> np.ndarray:
        chunk_indices, token_ids = self._look_up(texts)
        return chunk_indices.with_values(token_ids.lengths[chunk_indices.values]).sums()

    def encode(self, texts: Ragged) -> Ragged:
        chunk_indices, token_ids = self._look_up(texts)
        return token_ids.take(chunk_indices.values).joined(chunk_indices.offsets)

    def merge(self, pre_tokens: Ragged) -> Ragged:
        """Apply the merge rules to non-empty sequences of symbols until none applies."""
        result = np.empty_like(pre_tokens.values)
        result_lengths = pre_tokens.lengths
        symbols = pre_tokens.values.copy()
        lengths = pre_tokens.lengths
        rows = np.arange(len(pre_tokens))
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            symbol_rows = np.repeat(np.arange(len(rows)), lengths)

            done = min_ranks == NO_MERGE
            drop_mask = done[symbol_rows]
            result[concat_ranges(pre_tokens.offsets[rows[done]], lengths[done])] = (
                symbols[drop_mask]
            )
            result_lengths[rows[done]] = lengths[done]

            matches = _drop_overlapping_matches(
                np.flatnonzero((ranks == min_ranks[symbol_rows]) & ~drop_mask)
            )
            symbols[matches] = self._merged[ranks[matches]]
            drop_mask[matches + 1] = True
            ranks[matches] = -1
            keep_indices = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            lengths = (
                lengths - np.bincount(symbol_rows[matches], minlength=len(rows))
            )[~done]
            rows = rows[~done]

            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions, merged_positions - 1])
            ranks[stale_positions] = self._ranks(symbols, stale_positions)
        starts = pre_tokens.offsets[:-1]
        return pre_tokens.with_values(result).cut(starts, starts + result_lengths)

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        ranks = self._pairs.get_indexer(pairs).astype(np.int32)
        ranks[ranks < 0] = NO_MERGE
        return ranks

    def _look_up(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return each text's chunk indices and each chunk's token IDs, encoding only chunks that are not cached."""
        chunks = _split_into_chunks(texts)
        n_cached = len(self._known_chunks)
        dict_array = pa.concat_arrays(
            [self._known_chunks, chunks.to_binary()]
        ).dictionary_encode()
        token_ids = self._known_ids
        new_chunks = Ragged.of_bytes(dict_array.dictionary[n_cached:])
        for batch in iter_bounded_slices(new_chunks.lengths, MERGE_BATCH_SYMBOLS):
            token_ids = token_ids.followed_by(
                self._encode_chunks(new_chunks.between(batch.start, batch.stop))
            )
        self._known_chunks, self._known_ids = dict_array.dictionary[
            :MAX_CACHED_CHUNKS
        ], token_ids.between(0, MAX_CACHED_CHUNKS)
        return (
            Ragged(
                dict_array.indices.to_numpy()[n_cached:],
                np.searchsorted(chunks.offsets, texts.offsets),
            ),
            token_ids,
        )

    def _encode_chunks(self, chunks: Ragged) -> Ragged:
        is_plain = pc.match_substring_regex(
            chunks.to_strings(), PLAIN_CHUNK_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_rows = np.flatnonzero(is_plain)
        other_rows = np.flatnonzero(~is_plain)
        words = chunks.take(plain_rows)
        if not self._keeps_spaces:
            words = words.where(words.values != SPACE)
        split_chunks = [
            self._pre_tokens(chunks[row].tobytes().decode(errors="replace"))
            for row in other_rows.tolist()
        ]
        pre_tokens = [pre_token for chunk in split_chunks for pre_token in chunk]
        chars = words.with_values(self._letter_of_byte[words.values]).followed_by(
            Ragged(
                np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4"),
                lengths_to_offsets(list(map(len, pre_tokens))),
            )
        )
        symbols = self._inner_ids[chars.values]
        last_positions = chars.offsets[1:] - 1
        symbols[last_positions] = self._last_ids[chars.values[last_positions]]
        chunk_offsets = lengths_to_offsets(
            [1] * len(plain_rows) + list(map(len, split_chunks))
        )
        order = np.argsort(np.concatenate([plain_rows, other_rows]), kind="stable")
        bounds = self._independent_parts(chars)
        return (
            self.merge(Ragged(symbols, bounds))
            .joined(np.searchsorted(bounds, chars.offsets[chunk_offsets]))
            .take(order)
        )

    def _independent_parts(self, chars: Ragged) -> np.ndarray:
        """Return the pre-token offsets plus any internal boundaries that no token can span.

        Merging takes one iteration per applicable rule, so splitting a long sequence makes it much faster.
        """
        is_boundary = np.zeros(len(chars.values) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[chars.values[:-1], chars.values[1:]]
        is_boundary[chars.offsets] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _splitter(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._splitter_spec)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    def _pre_tokens(self, chunk: str) -> list[str]:
        """Split a chunk using the configured normalizer and pre-tokenizer, whose Unicode tables classify letters."""
        normalizer, pre_tokenizer = self._splitter
        pre_tokens = []
        for part in self._special_pattern.split(chunk):
            if part in self._specials:
                pre_tokens.append(self._specials[part])
            else:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns in a single scan without a shuffle.

    Both are 0 for null or empty text. A special token in the text counts as one token. Rows are counted
    independently, so IDs, duplicates and other columns do not affect the result. Empty input produces empty output.
    """
    encoder = broadcast_model(docs.sparkSession, BytePairEncoder(tokenizer_file))

    def count_bytes_and_tokens(texts: Ragged) -> Columns:
        return texts.lengths, encoder.value.count(texts)

    return with_struct_fields(
        docs,
        make_text_udf(
            count_bytes_and_tokens, "n_bytes long, n_tokens long", ENCODER_SLICE_BYTES
        )("text"),
    )
