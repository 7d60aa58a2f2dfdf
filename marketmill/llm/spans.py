"""Ranges of words or bytes within texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmill.llm.ragged import Ragged, coverage_mask

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def span(start: Column, stop: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def full_text_spans() -> Column:
    """Return an array with a single span that covers any text in full."""
    return F.array(span(F.lit(0), F.lit((1 << 31) - 1)))


@dataclass(frozen=True)
class Spans:
    """Disjoint, non-adjacent ranges [start, stop) within each text. `offsets` holds the start of each text."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(cls, column: pa.Array, offsets: np.ndarray) -> "Spans":
        """Merge each text's overlapping or adjacent spans, clipped to the text length. Spans may be unsorted."""
        starts = Ragged.of_lists(column, "start")
        stops = Ragged.of_lists(column, "stop")
        rows = starts.rows
        # Leave a one-position gap so that spans never merge across texts.
        shift = offsets[rows] + rows
        order = np.argsort(starts.values + shift)
        sorted_starts = starts.values[order] + shift
        max_stops = np.maximum.accumulate(
            np.minimum(stops.values[order], np.diff(offsets)[rows]) + shift
        )
        is_start = np.ones(len(rows), bool)
        is_start[1:] = sorted_starts[1:] > max_stops[:-1]
        return cls(
            rows[is_start],
            (sorted_starts - shift)[is_start],
            (max_stops - shift)[np.roll(is_start, -1)],
            offsets,
        )

    def at_least(self, min_length: int) -> "Spans":
        keep = self.stops - self.starts >= min_length
        return Spans(self.rows[keep], self.starts[keep], self.stops[keep], self.offsets)

    def mask(self) -> np.ndarray:
        """Return a mask of the positions covered by a span, across all texts."""
        base = self.offsets[self.rows]
        return coverage_mask(base + self.starts, base + self.stops, self.offsets[-1])

    def to_lists(self) -> pa.Array:
        spans = pa.StructArray.from_arrays([self.starts, self.stops], ["start", "stop"])
        return Ragged(
            spans, np.searchsorted(self.rows, np.arange(len(self.offsets)))
        ).to_lists()
