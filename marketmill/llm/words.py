"""Vectorized whitespace tokenization of UTF-8 encoded texts."""

from dataclasses import dataclass

import numpy as np

from marketmill.llm.hashing import hash_spans
from marketmill.llm.ragged import Ragged, coverage_mask, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the characters `first` and `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | in_range(data, "\t", "\r")


def build_byte_lookup(characters: str) -> np.ndarray:
    """Build a lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


def lower_ascii(texts: Ragged) -> Ragged:
    return texts.with_values(
        texts.values | in_range(texts.values, "A", "Z").view(np.uint8) * np.uint8(32)
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word `i` is `texts.values[starts[i]:stops[i]]`; the words of text `t` start at `offsets[t]`."""

    texts: Ragged
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        in_word = np.zeros(len(texts.values) + 2, bool)
        in_word[1:-1] = ~is_whitespace(texts.values)
        before, after = in_word[:-1], in_word[1:]
        is_start = after & ~before
        is_stop = before & ~after
        is_start[texts.offsets], is_stop[texts.offsets] = (
            after[texts.offsets],
            before[texts.offsets],
        )
        starts = np.flatnonzero(is_start)
        return cls(
            texts,
            starts,
            np.flatnonzero(is_stop),
            np.searchsorted(starts, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> Ragged:
        """Return each text as a sequence of 64-bit word hashes."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.stops), self.offsets
        )

    def numbers(self) -> Ragged:
        """Dictionary-encode each text as a sequence of word ids, which are equal if and only if the words are."""
        tokens = self.texts.cut(self.starts, self.stops).to_binary()
        return Ragged(tokens.dictionary_encode().indices.to_numpy(), self.offsets)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Ragged:
        """Join the words in each range [start, stop) with single spaces."""
        edges = lengths_to_offsets(self.stops - self.starts + 1)
        joined = np.full(edges[-1], SPACE, np.uint8)
        in_word = np.ones(edges[-1], bool)
        in_word[edges[1:] - 1] = False
        joined[in_word] = self.texts.values[~is_whitespace(self.texts.values)]
        return Ragged(joined, edges).cut(
            edges[starts], np.maximum(edges[stops] - 1, edges[starts])
        )

    def only(self, mask: np.ndarray) -> Ragged:
        """Return the texts with only the words where `mask` is true, dropping the whitespace after removed words."""
        removed = np.flatnonzero(~mask)
        text_ends = self.texts.offsets[self.texts.row_of(self.starts[removed]) + 1]
        next_starts = np.append(self.starts, len(self.texts.values))[removed + 1]
        return self.texts.where(
            ~coverage_mask(
                self.starts[removed],
                np.minimum(next_starts, text_ends),
                len(self.texts.values),
            )
        )
