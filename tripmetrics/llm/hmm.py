"""A hidden Markov model over integer symbols, trained with Baum-Welch across the partitions of a DataFrame.

Sequences are binary values of little-endian 16-bit symbols. Each task runs the scaled forward-backward recursions
(Rabiner, 1989), vectorized over many sequences, and returns only its expected counts for Spark to aggregate.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import (
    from_binary,
    interleave,
    concat_ranges,
    sum_segments,
    slice_batches,
)
from tripmetrics.llm.corpus import broadcast_model

SYMBOL_TYPE = "<u2"
SLICE_BYTES = 2 << 20

# Pseudocount per symbol, distributed over the states to avoid overfitting rare symbols.
_PRIOR_COUNT = 2.0


def _interleave_sequences(
    sequences: pa.Array,
) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
    """Return the symbols in time-major order, the time step offsets, each symbol's new index, and sequence lengths."""
    symbols, lengths = from_binary(sequences, SYMBOL_TYPE)
    index, offsets = interleave(lengths, concat_ranges(0, lengths))
    interleaved = np.empty(len(symbols), np.intp)
    interleaved[index] = symbols
    return interleaved, offsets, index, lengths


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``initial[state]``, ``transitions[from_state, to_state]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def _forward(self, state_probs: np.ndarray, offsets: list[int]) -> np.ndarray:
        """Run the forward pass in place, replacing emission probabilities with filtered state distributions.

        Returns each position's scaling factor, which is the probability of its symbol given the preceding symbols.
        """
        transitions = self.transitions.astype(state_probs.dtype)
        ones = np.ones((len(self.initial), 1), state_probs.dtype)
        scales = np.empty((len(state_probs), 1), state_probs.dtype)
        predicted = self.initial[None, :].astype(state_probs.dtype)
        for start, stop in itertools.pairwise(offsets):
            alpha = state_probs[start:stop]
            alpha *= predicted[: stop - start]
            alpha /= alpha.dot(ones, out=scales[start:stop])
            predicted = alpha.dot(transitions)
        return scales

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        symbols, offsets, index, lengths = _interleave_sequences(sequences)
        scales = self._forward(self.emissions.take(symbols, axis=0), offsets)
        return sum_segments(np.log10(scales[index, 0]), lengths)

    def expected_counts(self, sequences: pa.Array) -> np.ndarray:
        """Return the expected initial, transition and emission counts, stacked vertically with one column per state."""
        symbols, offsets, _, _ = _interleave_sequences(sequences)
        likelihoods = self.emissions.astype(np.float32).take(symbols, axis=0)
        state_probs = likelihoods.copy()
        likelihoods /= self._forward(state_probs, offsets)
        transitions_t = self.transitions.T.astype(np.float32)
        transition_sums = np.zeros_like(self.transitions)
        for prev_start, start, stop in reversed(
            list(zip(offsets, offsets[1:], offsets[2:]))
        ):
            next_likelihoods = likelihoods[start:stop]
            prev_step = slice(prev_start, prev_start + stop - start)
            transition_sums += state_probs[prev_step].T.dot(next_likelihoods)
            beta = next_likelihoods.dot(transitions_t)
            state_probs[prev_step] *= beta
            likelihoods[prev_step] *= beta
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emissions))
            for posterior in state_probs.T
        ]
        initial_counts = state_probs[: offsets[1]].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                initial_counts,
                transition_sums * self.transitions,
                np.stack(emission_counts, axis=1),
            ]
        )


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Sum the expected counts over all sequences (E-step). Each task emits one table, regardless of its input size."""
    model_broadcast = broadcast_model(sequences, model)
    state_columns = [f"state_{i}" for i in range(len(model.initial))]
    shape = (1 + len(state_columns) + len(model.emissions), len(state_columns))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, "symbols", SLICE_BYTES):
            total += model_broadcast.value.expected_counts(batch["symbols"])
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["row", *state_columns]
        )

    partial_counts = sequences.mapInArrow(
        count_partition,
        ", ".join(["row bigint", *(f"{name} double" for name in state_columns)]),
    )
    totals = (
        partial_counts.groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in state_columns])
        .toArrow()
    )
    model_broadcast.destroy()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.stack(
        [totals[name].to_numpy() for name in state_columns], axis=1
    )
    return counts


def baum_welch(
    sequences: DataFrame, weights: np.ndarray, n_states: int, iterations: int, seed: int
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column. ``weights`` must be positive and proportional to the symbol frequencies.

    States are initialized with high self-transition probabilities and randomly perturbed emissions, so they quickly
    specialize by language or text type. Smoothing keeps every probability above zero, even for empty input.
    """
    emission_noise = np.random.default_rng(seed).lognormal(
        size=(len(weights), n_states)
    )
    transitions = 0.9 * np.eye(n_states) + 0.1 / n_states
    model = HiddenMarkovModel(
        np.full(n_states, 1 / n_states),
        transitions,
        _normalize_counts(weights[:, None] * emission_noise, 0),
    )
    for _ in range(iterations):
        (initial_counts,), transition_counts, emission_counts = np.split(
            _compute_expected_counts(sequences.select("symbols"), model),
            [1, 1 + n_states],
        )
        state_given_symbol = _normalize_counts(
            emission_counts
            + _PRIOR_COUNT * _normalize_counts(emission_counts.sum(axis=0) + 1, 0),
            1,
        )
        emissions = _normalize_counts(weights[:, None] * state_given_symbol, 0)
        model = HiddenMarkovModel(
            _normalize_counts(initial_counts + 1, 0),
            _normalize_counts(transition_counts + 1, 1),
            emissions,
        )
    return model
