"""Ragged arrays: variable-length sequences stored in one flat NumPy array for vectorized processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Flag which of `size` positions fall in any range [start, stop). Ranges must be sorted by start and may overlap."""
    stops = np.maximum.accumulate(stops)
    edges = np.zeros(2 * len(starts) + 2, np.int64)
    edges[2:-1:2] = stops
    edges[1:-1:2] = np.maximum(starts, edges[:-2:2])
    edges[-1] = size
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build byte sequences from a string or binary column. Nulls become empty sequences."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array, field: str | None = None) -> "Ragged":
        """Build numeric sequences from a list column or one field of its structs. Nulls become empty sequences."""
        values = column.flatten().field(field) if field else column.flatten()
        return cls(
            values.to_numpy(zero_copy_only=False),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def view(self, dtype: np.dtype) -> "Ragged":
        """Reinterpret byte sequences as a wider `dtype`."""
        return Ragged(self.values.view(dtype), self.offsets // dtype.itemsize)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        sums = np.zeros(len(self), dtype)
        non_empty = np.flatnonzero(self.lengths)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=dtype
        )
        return sums

    def between(self, start: int, stop: int) -> "Ragged":
        """Return a zero-copy slice of the sequences in [start, stop)."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Copy each range [start, stop) of `values` into a new sequence."""
        return Ragged(
            self.values[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.cut(self.offsets[:-1][rows], self.offsets[1:][rows])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each sequence to the values where `mask` is true."""
        return Ragged(
            self.values[mask], lengths_to_offsets(self.with_values(mask).sums())
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the consecutive sequences in each group delimited by `group_offsets`."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)
