"""A hidden Markov model over integer symbols, trained on Spark with the Baum-Welch algorithm."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketmill.llm.kernels import (
    Columns,
    map_partitions,
    broadcast_model,
    iter_text_slices,
)
from marketmill.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SYMBOL_DTYPE = np.dtype("<u2")

SYMBOL_BATCH_SIZE = 1 << 19

# A high initial self-transition probability lets states specialize by language and style within a few iterations.
INITIAL_SELF_TRANSITION_PROB = 0.95

# Pseudo-counts per symbol for smoothing each state's emissions, distributed according to the overall frequencies.
EMISSION_PRIOR = 0.1


def iter_sequence_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield (row indices, sequences) slices from a binary column of non-empty sequences, longest first."""
    order = np.argsort(-Ragged.of_bytes(column).lengths, kind="stable")
    for row_slice, data in iter_text_slices(
        column.take(order), SYMBOL_BATCH_SIZE * SYMBOL_DTYPE.itemsize
    ):
        yield order[row_slice], data.view(SYMBOL_DTYPE)


def _to_time_major(sequences: Ragged) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the symbols in time-major order, their sequence indices and the offsets of the time steps.

    Sequences must be sorted longest first, so that those active at any time step form a prefix of the batch.
    """
    steps = np.arange(sequences.lengths[0])
    n_active = np.searchsorted(-sequences.lengths, -steps)
    seq_ids = concat_ranges(np.zeros_like(n_active), n_active)
    return (
        sequences.values[sequences.offsets[seq_ids] + np.repeat(steps, n_active)],
        seq_ids,
        lengths_to_offsets(n_active).tolist(),
    )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by the probabilities `initial[state]`, `transitions[from, to]` and `emissions[symbol, state]`."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), n_states)
        )
        transitions = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Estimate a smoothed model from aggregated `expected_counts` (the M-step)."""
        (initial,), transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        initial = initial + 1
        transitions = transitions + 1
        emissions = emissions + EMISSION_PRIOR * len(frequencies) * frequencies[:, None]
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(
            initial / initial.sum(), transitions, emissions / emissions.sum(axis=0)
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass. Return filtered state probabilities and each P(symbol | preceding symbols)."""
        state_probs = self.emissions.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        predicted = self.initial[None, :]
        ones = np.ones((len(self.initial), 1))
        for start, stop in pairwise(step_offsets):
            alpha = state_probs[start:stop]
            alpha *= predicted[: stop - start]
            alpha /= alpha.dot(ones, out=scales[start:stop])
            predicted = alpha.dot(self.transitions)
        return state_probs, scales

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths. Input must be sorted longest first."""
        symbols, seq_ids, step_offsets = _to_time_major(sequences)
        return np.bincount(
            seq_ids, np.log10(self._forward(symbols, step_offsets)[1][:, 0])
        )

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run forward-backward and return stacked initial, transition and emission counts, one column per state."""
        symbols, _, step_offsets = _to_time_major(sequences)
        state_probs, scales = self._forward(symbols, step_offsets)
        scaled_emissions = self.emissions.take(symbols, axis=0)
        scaled_emissions /= scales
        beta = np.ones((len(sequences), len(self.initial)))
        transition_sums = np.zeros_like(self.transitions)
        transitions_t = np.ascontiguousarray(self.transitions.T)
        for step in range(len(step_offsets) - 2, 0, -1):
            prev_start, start, stop = step_offsets[step - 1 : step + 2]
            n_active = stop - start
            weighted_beta = scaled_emissions[start:stop]
            prev_probs = state_probs[prev_start : prev_start + n_active]
            weighted_beta *= beta[:n_active]
            transition_sums += prev_probs.T.dot(weighted_beta)
            prev_probs *= weighted_beta.dot(transitions_t, out=beta[:n_active])
        symbols = symbols.astype(np.intp)
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emissions))
            for posterior in state_probs.T
        ]
        return np.vstack(
            [
                state_probs[: len(sequences)].sum(axis=0),
                transition_sums * self.transitions,
                np.column_stack(emission_counts),
            ]
        )


def _aggregate_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    n_symbols, n_states = model.emissions.shape
    model_broadcast = broadcast_model(sequences.sparkSession, model)
    shape = (1 + n_states + n_symbols, n_states)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in batches:
            for _, sequence_slice in iter_sequence_slices(batch["symbols"]):
                counts += model_broadcast.value.expected_counts(sequence_slice)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield nonzero_rows, *counts[nonzero_rows].T

    state_columns = [f"state_{state}" for state in range(n_states)]
    partial_counts = map_partitions(
        sequences,
        accumulate_counts,
        ", ".join(["row int", *(f"{name} double" for name in state_columns)]),
    )
    summed_counts = partial_counts.groupBy("row").sum(*state_columns).toArrow()
    model_broadcast.destroy()
    totals = np.zeros(shape)
    totals[summed_counts["row"].to_numpy()] = np.column_stack(summed_counts.columns[1:])
    return totals


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Train on the binary `symbols` column. Each iteration does a full scan and collects only model-sized counts."""
    model = HiddenMarkovModel.random(frequencies, n_states, seed)
    for _ in range(iterations):
        model = HiddenMarkovModel.from_counts(
            _aggregate_expected_counts(sequences.select("symbols"), model), frequencies
        )
    return model
